"""Encode text into subword pieces and decode it again.

The segmentation is the unigram one: of all ways to cut a text into pieces of a
vocabulary, take the one with the highest sum of log scores (Viterbi). Pieces sit in a
double-array trie over their UTF-8 bytes. A character that no piece covers is spelled
with byte pieces, at a score below every other. In the vocabulary a marker stands for a
space; one space is put before the text, so that a word reads alike wherever it stands.
Decoding joins the pieces' bytes and takes that space away again, which restores every
text exactly.

No piece has a space after another character, so a text is cut before each run of
spaces and every distinct part is segmented once per batch, all parts side by side in
numpy.

Defined cases: a null text has null pieces and decodes to null; the empty text has no
pieces; ties go to the longer last piece; repeated rows are encoded alike.
"""

from __future__ import annotations

import dataclasses
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import text_or_empty
from shelfline.sources.tables import read_table

MARKER = "▁"
_PART = re.compile(" *[^ ]+| +$")
#: Texts are encoded in groups of about this many characters, which bounds a task's memory.
GROUP_CHARS = 60_000


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, their log scores, and the id of the piece for byte 0."""

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    first_byte: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces.

    Files of the merge-based kind score a piece by its rank, not by its frequency. For
    those, Zipf's law turns the rank into a log score: ``-log(rank + 2)``, less the
    logarithm of the normalising sum.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    raw = np.array([model.get_score(i) for i in range(n)])
    in_use = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(n)])
    ranks = np.maximum(-raw, 0.0)
    if (raw[in_use] <= 0).all() and (raw[in_use] == np.round(raw[in_use])).all():
        ranks = np.where(ranks < n, ranks, 0.0)
        scores = -np.log(ranks + 2) - np.log(np.sum(1 / (ranks[in_use] + 2)))
    else:
        scores = raw
    first_byte = next(i for i in range(n) if model.is_byte(i))
    pieces = [model.id_to_piece(i).replace(MARKER, " ").encode() if in_use[i] else b"" for i in range(n)]
    for b in range(256):
        pieces[first_byte + b] = bytes([b])
    return Vocabulary(tuple(pieces), tuple(scores.tolist()), first_byte)


class DoubleArray:
    """A trie in two arrays: from state ``s``, byte ``c`` leads to ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self, keys: dict[bytes, int]):
        children: dict[bytes, set[int]] = {b"": set()}
        for key in keys:
            for i in range(len(key)):
                children.setdefault(key[:i], set()).add(key[i])
        size = 256 * sum(len(c) > 1 for c in children.values()) + 2 * len(children) + 512
        self.base, self.check, self.value = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
        taken, states = bytearray(size), {b"": 0}
        taken[0] = 1
        single = wide = 1  # where the search for free places begins, for one child and for more
        for prefix in sorted(children, key=len):
            state, codes = states[prefix], sorted(children[prefix])
            if len(codes) == 1:
                single = max(taken.index(0, single), codes[0] + 1)
                base = single - codes[0]
            else:
                base = wide
                while any(taken[base + c] for c in codes):
                    base += 1
                wide = max(wide, base - 64)
            self.base[state] = base
            for c in codes:
                taken[base + c], self.check[base + c] = 1, state
                child = prefix + bytes([c])
                self.value[base + c] = keys.get(child, -1)
                if child in children:
                    states[child] = base + c
        end = len(taken.rstrip(b"\0")) + 256
        self.base, self.check, self.value = (x[:end].copy() for x in (self.base, self.check, self.value))


class Encoder:
    """Viterbi segmentation of many strings at a time."""

    def __init__(self, vocabulary: Vocabulary):
        keys = {
            p: i
            for i, p in reversed(list(enumerate(vocabulary.pieces)))
            if p and not 0 <= i - vocabulary.first_byte < 256
        }
        if any(b" " in p.lstrip(b" ") for p in keys):
            raise ValueError("a piece has a space after another character, so texts cannot be cut at spaces")
        self.trie = DoubleArray(keys)
        self.scores = np.array(vocabulary.scores)
        self.first_byte = vocabulary.first_byte
        self.unknown = float(self.scores[list(keys.values())].min()) - 10.0
        self.widths = np.array([len(p) for p in vocabulary.pieces], np.int64)

    def segment(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the strings ``data[bounds[i]:bounds[i + 1]]``: all ids joined, and their number per string."""
        bounds = bounds.astype(np.int32)
        lengths = np.diff(bounds)
        string = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        cell = np.arange(len(data), dtype=np.int32) + string  # a string of n bytes has n + 1 cells, one per cut
        spelled = self.first_byte + data.astype(np.int32)

        lead = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        width = np.searchsorted(np.array([0xC0, 0xE0, 0xF0], np.uint8), data[lead], side="right").astype(np.int32) + 1
        edges = [(lead, width, spelled[lead + width - 1], np.full(len(lead), self.unknown))]
        at, state, depth, trie = lead, np.zeros(len(lead), np.int32), 0, self.trie
        left = bounds[1:][string[lead]] - lead
        while len(at):
            step = trie.base[state] + data[at + depth]
            alive = trie.check[step] == state
            depth += 1
            piece = trie.value[step]
            found = np.flatnonzero(alive & (piece >= 0))
            piece = piece[found]
            edges.append((at[found], np.full(len(found), depth, np.int32), piece, self.scores[piece]))
            alive = np.flatnonzero(alive & (left > depth))
            at, left, state = at[alive], left[alive], step[alive]
        start, width, piece, score = (np.concatenate(x) for x in zip(*edges, strict=True))

        # Edges that leave from the same place of their strings never meet: one step for all.
        place = start - bounds[:-1][string[start]]
        order = np.argsort(place.astype(np.uint16) if lengths.max(initial=0) < 65536 else place, kind="stable")
        origin, target, piece, score = cell[start][order], (cell[start] + width)[order], piece[order], score[order]
        best = np.full(len(data) + len(lengths), -np.inf)
        first = bounds[:-1] + np.arange(len(lengths))
        best[first] = 0.0
        back = np.zeros(len(best), np.int32)
        back[cell + 1] = spelled
        begin = 0
        for end in np.cumsum(np.bincount(place)).tolist():
            t, new = target[begin:end], best[origin[begin:end]] + score[begin:end]
            better = new > best[t]
            best[t[better]], back[t[better]] = new[better], piece[begin:end][better]
            begin = end
        return self._trace(back, first, lengths)

    def _trace(self, back, first, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Follow the best cuts from every string's end to its start."""
        rows, cell, steps = np.arange(len(first)), first + lengths, []
        number = np.zeros(len(first), np.int64)
        while len(rows):
            open_ = cell > first[rows]
            rows, cell = rows[open_], cell[open_]
            piece = back[cell]
            steps.append((rows, piece))
            number[rows] += 1
            cell = cell - self.widths[piece]
        last = np.cumsum(number) - 1
        ids = np.empty(int(number.sum()), np.int32)
        for k, (rows, piece) in enumerate(steps):
            ids[last[rows] - k] = piece
        return ids, number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the number of ids per text."""
        parts: list[str] = []
        sizes = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = _PART.findall(" " + text) if text else []
            sizes[i] = len(found)
            parts += found
        coded = pa.array(parts, pa.large_string()).dictionary_encode()
        distinct, codes = coded.dictionary, coded.indices.to_numpy()
        if not len(codes):
            return np.empty(0, np.int32), sizes
        bounds = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
        ids, number = self.segment(np.frombuffer(distinct.buffers()[2], np.uint8)[: bounds[-1]], bounds)
        pieces = gather(ids, np.cumsum(number) - number, number, codes)
        of_part = np.concatenate(([0], np.cumsum(number[codes])))
        last = np.cumsum(sizes)
        return pieces, of_part[last] - of_part[last - sizes]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Join the runs ``values[start:start + length]`` named by ``codes``."""
    size = lengths[codes]
    shift = starts[codes] - (np.cumsum(size) - size)
    return values[np.arange(int(size.sum())) + np.repeat(shift, size)]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about ``GROUP_CHARS``; a longer text stands alone."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // GROUP_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        yield texts.slice(begin, end - begin)


class Decoder:
    """Joins the bytes of pieces and takes away the space put before a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        self.lengths = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def text(self, ids: np.ndarray) -> str:
        return gather(self.data, self.starts, self.lengths, ids).tobytes()[1:].decode("utf-8", "replace")


def coded_groups(encoder: Encoder, decoder: Decoder, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Pieces and decoded texts, a group at a time, so that a batch's results are never held together."""
    for batch in batches:
        for group in _groups(batch):
            ids, number = encoder.encode([t or "" for t in group.to_pylist()])
            bounds = np.concatenate(([0], np.cumsum(number)))
            pieces = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=group.is_null())
            texts = [
                decoder.text(ids[a:b]) if present else None
                for a, b, present in zip(bounds, bounds[1:], group.is_valid().to_pylist(), strict=False)
            ]
            yield pa.StructArray.from_arrays([pieces, pa.array(texts, pa.string())], ["pieces", "decoded"])


def coded(text: Column | str, vocabulary: Vocabulary) -> Column:
    """``pieces`` (the ids of a text's pieces) and ``decoded`` (the text that these ids spell).

    Both come from one Python step; the trie is built here, once, and sent to the tasks.
    """
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)

    @F.arrow_udf("struct<pieces:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from coded_groups(encoder, decoder, batches)

    return both(text)


def encoded(documents: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """The documents with ``pieces`` (ids), ``n_pieces``, and ``decoded``, the text those ids spell.

    These three replace columns of the same names.
    """
    both = coded(text, read_vocabulary(vocabulary or default_vocabulary()))
    found = documents.select(F.struct(*documents.columns).alias("row"), both.alias("coded"))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("pieces", "n_pieces", "decoded")]
    size = F.coalesce(F.size("coded.pieces"), F.lit(0)).cast("long")
    return found.select(*kept, "coded.pieces", size.alias("n_pieces"), "coded.decoded")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, and whether decoding them restores its text."""
    coded = encoded(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = text_or_empty("decoded") == text_or_empty("text")
    return coded.select("doc_id", "pieces", "n_pieces", restored.alias("restored"))
