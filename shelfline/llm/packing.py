"""Pack tokenised documents into training sequences that hold one document each.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the full
sequence length as fit, then the binary digits of what remains. Each piece is a sequence of its
own. Sequences of one length form a bucket, from which batches need no padding at all, and no
attention mask is needed to keep documents apart, since no sequence has two of them.

Texts are cut where they are tokenised and nothing is exchanged. A sequence's number is made of
its bucket, its task and its place among the task's sequences of that length: in the order of
their numbers, sequences stand one bucket after the other, the longest first.

Defined cases: null reads as the empty text, which is its end token alone; repeated rows are
packed once each; a text of any length is tokenised whole; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfline.llm.words import text_or_empty
from shelfline.sources.tables import read_table

VOCABULARY = "byte_bpe_50k"
#: How byte-level vocabularies of this family cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task hands on its pieces whenever they hold so many tokens.
GROUP_TOKENS = 1_000_000
#: Where a sequence number holds its bucket and its task.
BUCKET_SHIFT, TASK_SHIFT = 58, 32


@functools.lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    """A function from text to ids, once per worker process. ``vocabulary`` is a path without its ending."""
    import tiktoken
    import tokenizers

    exact = tokenizers.Tokenizer.from_file(vocabulary + ".json")
    special = {t.content: i for i, t in exact.get_added_tokens_decoder().items()}
    with open(vocabulary + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on very long runs of white space
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return ids


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def piece_lengths(tokens: int, full: int) -> np.ndarray:
    """Full sequences, then the powers of two that make up the rest, longest first."""
    rest = tokens % full
    digits = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    return np.array([full] * (tokens // full) + digits, np.int64)


def _cut(vocabulary: str, full: int, end: int):
    """Tokenise and cut texts; number a task's pieces of each length."""

    def emit(held: list[tuple[int, np.ndarray, np.ndarray]], seen: dict[int, int], task: int) -> pa.RecordBatch:
        lengths = np.concatenate([h[2] for h in held])
        number = np.array([len(h[2]) for h in held])
        tokens = np.array([len(h[1]) for h in held])
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        sequence = np.empty(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            same, bucket = np.flatnonzero(lengths == length), (full // length).bit_length() - 1
            sequence[same] = (bucket << BUCKET_SHIFT) + (task << TASK_SHIFT) + seen.get(length, 0) + np.arange(len(same))
            seen[length] = seen.get(length, 0) + len(same)
        ids = pa.array(np.concatenate([h[1] for h in held]).view(np.int32))
        return pa.RecordBatch.from_pydict({
            "key": np.repeat([h[0] for h in held], number),
            "start": bounds[:-1] - np.repeat(np.cumsum(tokens) - tokens, number),
            "length": lengths,
            "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), ids),
            "document_tokens": np.repeat(tokens, number),
            "sequence_id": sequence,
        })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, seen, held, size, task = _tokenizer(vocabulary), {}, [], 0, 0
        for batch in batches:
            for key, text, task in zip(*(batch[c] for c in ("key", "text", "task")), strict=True):
                ids, task = np.append(tokenize(text.as_py()), np.uint32(end)), task.as_py()
                held.append((key.as_py(), ids, piece_lengths(len(ids), full)))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    yield emit(held, seen, task)
                    held, size = [], 0
        if held:
            yield emit(held, seen, task)

    return cut


def packed(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    vocabulary: str | None = None,
    full: int = 1024,
    end: int = 0,
) -> DataFrame:
    """The sequences: ``key``, ``start`` (the document's tokens before it), ``length``, ``ids``, ``document_tokens``, ``sequence_id``.

    ``full`` is the longest sequence, a power of two; ``end`` is the token put after each document.
    """
    if full & (full - 1):
        raise ValueError("the full sequence length must be a power of two")
    rows = documents.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"), F.spark_partition_id().alias("task"))
    schema = "key long, start long, length long, ids array<int>, document_tokens long, sequence_id long"
    return rows.mapInArrow(_cut(vocabulary or default_vocabulary(), full, end), schema).withColumnRenamed("key", key)


@F.arrow_udf(LongType())
def checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of ids as unsigned little-endian 32-bit numbers."""
    bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document went."""
    sequences = packed(read_table(spark, data_dir, "documents"))
    return sequences.select(
        "doc_id", "start", "length", checksum("ids").alias("ids_crc32"),
        F.col("document_tokens").alias("doc_tokens"), "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
