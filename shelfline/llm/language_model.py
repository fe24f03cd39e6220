"""Score texts with an n-gram language model: Katz backoff over Good-Turing discounts.

The model is learned from all training documents. A token after the longest history it was
seen with takes the discounted probability there; any other takes its probability after
the next shorter history, and at last its own, times the history's backoff weight. That is
the mass the discounts left over, divided by what unseen successors sum up to. For every
history the probabilities of all tokens and of one unknown token so add up to exactly 1.

Tokens are words with A-Z in lower case, and one end per text. Texts are dealt into groups
of a few million tokens, kept as arrays of word numbers. A group asks for what it needs:
it lists its different words, then its different n-grams, each with its own count. Those of
one history meet in one part, which adds up the counts of all groups and answers each of them.
So a common n-gram is one entry per group, however often it occurs, and what moves and is
stored stays near the size of the texts. Followers of very common words are dealt over
several parts; only the sums of those words are known to every task.

Defined cases: null reads as the empty text, which is one end; without training documents
every token is unknown and scores 0 (probability 1); repeated rows with one id count as
one longer document.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.words import WORD, fold, numbered, staged, text_or_empty
from shelfline.sources.tables import read_table

#: Counts above this are taken as they are.
RELIABLE = 5
#: Added to every count by the plain score.
ADDED = 0.1
#: Bytes of text in a group, and tokens for each part that counts n-grams.
GROUP_BYTES, PART_TOKENS = 8 << 20, 1_000_000
#: Stands between texts and their end; words have no space and so differ from it.
END = " end"


def tokens(text: Column | str) -> Column:
    """Hashes of a text's words and its end. A word has no space, so the marks are no words."""
    lower = F.translate(text_or_empty(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.transform(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return F.concat(words, F.array(F.xxhash64(F.lit(END))))


def neighbours(documents: DataFrame, text: str, key: str, training: Column, order: int = 3) -> DataFrame:
    """``id``, ``training``, histories ``h`` (one token), ``h2``, ... up to ``order - 1`` tokens, and token ``w``; a row per token."""
    listed = documents.select(F.col(key).alias("id"), training.alias("training"), tokens(text).alias("t"))
    padded = listed.withColumn("b", F.concat(F.array_repeat(F.xxhash64(F.lit(" start")), order - 1), "t"))

    def row(w: Column, i: Column) -> Column:
        before = [F.get("b", i + (order - 1 - k)) for k in range(1, order)]
        longer = [F.xxhash64(*before[:k]).alias(f"h{k}") for k in range(2, order)]
        return F.struct(before[0].alias("h"), *longer, w.alias("w"))

    return padded.select("id", "training", F.explode(F.transform("t", row)).alias("p")).select("id", "training", "p.*")


def good_turing(of_count: dict[int, int], reliable: int = RELIABLE) -> list[float]:
    """Discounts for counts 1 to ``reliable`` from how many n-grams have each count.

    Where the counts are too few for the estimate to lie between 0 and 1, the share
    ``r / (r + 1)`` is used.
    """
    common = (reliable + 1) * of_count.get(reliable + 1, 0) / max(1, of_count.get(1, 0))
    out = []
    for r in range(1, reliable + 1):
        expected = (r + 1) * of_count.get(r + 1, 0) / max(1, r * of_count.get(r, 0))
        d = (expected - common) / (1 - common) if common != 1 else 0.0
        out.append(d if 0 < d < 1 else r / (r + 1))
    return out


def packed(**arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes. First bytes of all numbers lie together, then second ones, and so on."""
    plain, out = io.BytesIO(), pa.BufferOutputStream()
    planes = {f"{k} {a.dtype.str[1:]}": np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T for k, a in arrays.items()}
    np.savez(plain, **{k: np.ascontiguousarray(p) for k, p in planes.items()})
    with pa.CompressedOutputStream(out, "zstd") as f:
        f.write(plain.getbuffer())
    return out.getvalue().to_pybytes()


def unpacked(data: bytes) -> dict[str, np.ndarray]:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as f, np.load(io.BytesIO(f.read())) as planes:
        return {k.split()[0]: np.ascontiguousarray(planes[k].T).reshape(-1).view(k.split()[1]) for k in planes.files}


def gathered(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows in tables of about ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for i in range(0, batch.num_rows, step):
            held.append(batch.slice(i, step))
            total += held[-1].nbytes
            if total >= size:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


def split_texts(text: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Tokens of all texts as places in a list of different words, that list, and the tokens of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(text.fill_null("")))
    words, offsets = split.flatten(), split.offsets.to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[offsets]
    coded = words.filter(real).dictionary_encode()
    listed = pa.concat_arrays([coded.dictionary, pa.array([END])])
    return np.insert(coded.indices.to_numpy(), before[1:], len(listed) - 1), listed, np.diff(before) + 1


def grouped(rows: DataFrame) -> DataFrame:
    """Groups of texts (``id``, ``learn``, ``ask``, ``text``) or of tokens with their histories (``w`` for ``text``, ``h``, ...)."""
    histories = [c for c in rows.columns if c.startswith("h")]

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, table in enumerate(gathered(batches, GROUP_BYTES)):
            column = {c: table[c].combine_chunks() for c in table.column_names}
            if histories:
                coded = column["w"].cast(pa.string()).dictionary_encode()
                places, words, lengths = coded.indices.to_numpy(), coded.dictionary, np.ones(len(table), int)
            else:
                places, words, lengths = split_texts(column["text"])
            learn, ask = (column[c].to_numpy(zero_copy_only=False) for c in ("learn", "ask"))
            seen = np.bincount(places[np.repeat(learn, lengths)], minlength=len(words))
            given = {c: column[c].to_numpy() for c in histories}
            data = packed(places=places.astype(np.int32), lengths=lengths, learn=learn, ask=ask, **given)
            ids, words, seen = (pa.ListArray.from_arrays([0, len(x)], x) for x in (column["id"], words, pa.array(seen)))
            yield pa.RecordBatch.from_pydict(
                {"group": [first + i], "size": [len(places)], "ids": ids, "data": [data], "words": words, "seen": seen}
            )

    kind = rows.schema["id"].dataType.simpleString()
    return staged(
        rows.mapInArrow(group, f"group long, size long, ids array<{kind}>, data binary, words array<string>, seen array<long>"),
        "language-texts",
        codec="zstd",
    )


@dataclass
class Level:
    """What is known of n-grams of one length: discounts, and sums of very common histories by number."""

    discounts: np.ndarray
    common: np.ndarray


@dataclass
class Known:
    """Figures of the whole training text: its tokens, different words and unknown share; and its levels so far."""

    tokens: int
    distinct: int
    unknown: float
    parts: int
    common: int
    levels: tuple[Level, ...] = ()


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)) % np.uint64(parts)


def changes(keys: np.ndarray) -> np.ndarray:
    """Where a key differs from the one before it."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])


class Grams:
    """The different n-grams of a group at one level, by history, and the part that counts each."""

    def __init__(self, group: dict[str, np.ndarray], histories: np.ndarray, place: np.ndarray, common: int):
        """``place`` has for every token its history among ``histories``; numbers up to ``common`` are very common words."""
        words = len(group["number"])
        pairs, self.of = np.unique(place * words + group["places"], return_inverse=True)
        self.history, self.w = histories[pairs // words], group["number"][pairs % words]
        # Followers of a very common word are dealt by themselves.
        self.common = (self.history >= 0) & (self.history <= common)
        self.keys = np.where(self.common, self.history + (self.w << 32), self.history)

    def deal(self, parts: int) -> None:
        part = part_of(self.keys, parts)
        self.order = np.argsort(part, kind="stable")
        self.parts, self.starts = np.unique(part[self.order], return_index=True)


def levels_of(group: dict[str, np.ndarray], known: Known, levels: int) -> Iterator[Grams]:
    """N-grams of a group from the shortest history on."""
    if "h" in group:
        for name in sorted(c for c in group if c.startswith("h"))[:levels]:
            grams = Grams(group, *np.unique(group[name], return_inverse=True), -1)
            grams.deal(known.parts)
            yield grams
        return
    first = np.cumsum(group["lengths"]) - group["lengths"]
    # A history is the n-gram that ends before the token. The start of a text has number 0.
    names, ends = group["number"], group["places"]
    for level in range(levels):
        place = np.empty(len(ends), np.int64)
        place[1:] = ends[:-1]
        place[first] = len(names)
        grams = Grams(group, np.append(names, 0), place, -1 if level else known.common)
        grams.deal(known.parts)
        yield grams
        # Sorted by last token, on which the figures of the shorter history depend; so these compress well.
        names = (grams.w << 32) + grams.history
        order, rank = np.argsort(names), np.empty(len(names), np.int64)
        rank[order] = np.arange(len(names))
        names, ends = names[order], rank[grams.of]


def probabilities(group: dict[str, np.ndarray], known: Known, levels: list[Grams]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of every token of a group by the levels known so far; its count at the last of them, and its history's."""
    n_here = group["c"][group["places"]]
    p = np.where(n_here > 0, n_here / max(known.tokens, 1) * (1 - known.unknown), known.unknown)
    times_here = np.zeros(len(p), np.int64)
    for k, (level, grams) in enumerate(zip(known.levels, levels, strict=False)):
        n, times, sums = (np.concatenate([group.pop(f"{c}-{k}-{part}") for part in grams.parts]) for c in ("n", "times", "sums"))
        history, common = grams.history[grams.order], grams.common[grams.order]
        new = changes(history)
        new[grams.starts] = True
        place, history, common = np.cumsum(new) - 1, history[new], common[new]
        unseen = np.bincount(place, weights=n == 0) > 0
        sums = sums.reshape(-1, RELIABLE + 1)
        times[common] = level.common[history[common], 0]
        sums[common[unseen]] = level.common[history[common & unseen], 1:]
        # One added to a history's count leaves some mass for unseen tokens after every history,
        # and so at least the share below for those unseen after a longer one.
        lost = sums[:, 1:] @ (np.arange(1, RELIABLE + 1) * (1 - level.discounts[1 : RELIABLE + 1]))
        left = (1 + lost) / (times[unseen] + 1) / np.maximum(1 - sums[:, 0], 1 / (known.tokens + 1))
        backoff = np.ones(len(times))
        backoff[unseen] = np.where(times[unseen] > 0, left, 1.0)
        at = np.empty(len(n), np.int64)
        at[grams.order] = np.arange(len(n))
        at = at[grams.of]
        n_here, place = n[at], place[at]
        times_here = times[place]
        p = np.where(n_here > 0, discounted(n_here, times_here, level), backoff[place] * p)
    return p, n_here, times_here


def discounted(n: np.ndarray, times: np.ndarray, level: Level) -> np.ndarray:
    return n * level.discounts[np.minimum(n, RELIABLE + 1)] / (times + 1)


def merged(table: pa.Table) -> dict[str, np.ndarray]:
    """All arrays of a group, with its words in the order of their numbers."""
    group = {k: a for data in table["data"] if data.is_valid for k, a in unpacked(data.as_py()).items()}
    order = np.argsort(group["number"])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return group | {"places": rank[group["places"]], "number": group["number"][order], "c": group["c"][order]}


def small(a: np.ndarray) -> np.ndarray:
    """Whole numbers in four bytes where they fit."""
    return a.astype(np.int32) if len(a) == 0 or a.max() < 2**31 else a


def asked(known: Known) -> Callable[[pa.Table], pa.Table]:
    """Lists a group's n-grams of the next level for the parts that count them."""

    def ask(table: pa.Table) -> pa.Table:
        group = merged(table)
        *shorter, grams = levels_of(group, known, len(known.levels) + 1)
        n = np.bincount(grams.of[np.repeat(group["learn"], group["lengths"])], minlength=len(grams.w))
        lower, times = np.empty((2, len(grams.w)), np.int64)
        _, lower[grams.of], times[grams.of] = probabilities(group, known, shorter)
        data = []
        for i in np.split(grams.order, grams.starts[1:]):
            # Groups that only ask for an n-gram leave its shorter one to those that learn from it.
            counts = {"n": small(n[i]), "lower": small(lower[i] * (n[i] > 0)), "times": small(times[i] * (n[i] > 0))}
            data.append(packed(h=grams.history[i], w=small(grams.w[i]), common=grams.common[i], **counts))
        return pa.table({"part": pa.array(grams.parts.astype(np.int64)), "group": [table["group"][0].as_py()] * len(data), "data": data})

    return ask


def answered(known: Known) -> Callable[[pa.Table], pa.Table]:
    """Adds up the n-grams of one part over all groups, and answers each group in its own order."""
    level = len(known.levels)

    def answer(table: pa.Table) -> pa.Table:
        part, lists = table["part"][0].as_py(), [unpacked(d.as_py()) for d in table["data"]]
        ends = np.cumsum([len(x["h"]) for x in lists])[:-1]
        h, w, n, lower, times, common = (np.concatenate([x[c] for x in lists]) for c in ("h", "w", "n", "lower", "times", "common"))
        lists.clear()
        new = changes(h)
        new[ends] = True
        histories, place = np.unique(h[new], return_inverse=True)
        place = place[np.cumsum(new) - 1]
        pairs, of = np.unique((place << 32) + w, return_inverse=True)
        total, p = np.bincount(of, weights=n).astype(np.int64), np.empty(len(pairs))
        own = n > 0
        lower, times, p[:] = lower[own], times[own], 0.0
        p[of[own]] = discounted(lower, times, known.levels[-1]) if level else lower / max(known.tokens, 1) * (1 - known.unknown)
        columns = [total, p, *(total == r for r in range(1, RELIABLE + 1))]
        sums = np.stack([np.bincount(pairs >> 32, weights=x) for x in columns], axis=1)

        data = []
        for i, j, starts in zip(np.split(of, ends), np.split(place, ends), np.split(new, ends), strict=True):
            # Only histories with an unseen token need more than their count.
            unseen = np.bincount(np.cumsum(starts) - 1, weights=total[i] == 0) > 0
            own = sums[j[starts]]
            found = {"n": small(total[i]), "times": small(own[:, 0].astype(np.int64)), "sums": own[unseen, 1:].reshape(-1)}
            data.append(packed(**{f"{c}-{level}-{part}": a for c, a in found.items()}))
        of_count, rest = [int((total == r).sum()) for r in range(1, RELIABLE + 2)], [None] * (len(data) - 1)
        shared = [{"h": int(histories[i]), "sums": sums[i].tolist()} for i in np.unique(place[common])]
        return pa.table(
            {
                "group": table["group"],
                "data": data,
                "of_count": pa.array([of_count, *rest], pa.list_(pa.int64())),
                "common": pa.array([shared, *rest], pa.list_(pa.struct({"h": pa.int64(), "sums": pa.list_(pa.float64())}))),
            }
        )

    return answer


def numbers(table: pa.Table) -> pa.Table:
    """The number and count of each of a group's words, in its order."""
    order = np.argsort(table["place"].to_numpy())
    data = packed(number=table["position"].to_numpy()[order] + 1, c=table["c"].to_numpy()[order])
    return pa.table({"group": table["group"][:1], "data": [data]})


def scores(groups: DataFrame, levels: int) -> DataFrame:
    """Per ``id``: tokens, known tokens, training tokens, plain and model score."""
    listed = groups.select("group", F.posexplode(F.arrays_zip("words", "seen")).alias("place", "p")).select("group", "place", "p.*")
    counts = listed.groupBy("words").agg(F.sum("seen").alias("c"))
    # Numbers from the most frequent word on take few bytes.
    words = numbered(counts.select("*", F.lit(0).alias("all"), (-F.col("c")).alias("falling")), "all", ["falling", "words"], "language-words", codec="zstd")
    total = words.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1), F.count_if(F.col("c") > PART_TOKENS // 4)).first()
    # Words seen once tell how much an unknown word is to be expected.
    unknown = min(0.5, max(total[2], 1) / total[0]) if total[0] else 1.0
    size = groups.agg(F.sum("size")).first()[0] or 0
    known = Known(total[0] or 0, total[1], unknown, 1 + size // PART_TOKENS, total[3])

    places = listed.join(words.select("words", "position", "c"), "words").select("group", "place", "position", "c")
    numbered_words = staged(places.groupBy("group").applyInArrow(numbers, "group long, data binary"), "language-numbers")
    rows = groups.select("group", "data", "ids").unionByName(numbered_words, allowMissingColumns=True)
    for _ in range(levels):
        lists = rows.select("group", "data").groupBy("group").applyInArrow(asked(known), "part long, group long, data binary")
        answers = staged(
            lists.groupBy("part").applyInArrow(
                answered(known), "group long, data binary, of_count array<long>, common array<struct<h: long, sums: array<double>>>"
            ),
            "language-grams",
        )
        of_count = answers.agg(*[F.sum(F.get("of_count", F.lit(r))) for r in range(RELIABLE + 1)]).first()
        discounts = good_turing({r: n or 0 for r, n in enumerate(of_count, 1)})
        common = np.zeros((known.common + 1, RELIABLE + 2))
        shared = answers.select(F.explode("common").alias("s")).groupBy("s.h")
        for r in shared.agg(*[F.sum(F.get("s.sums", F.lit(i))) for i in range(RELIABLE + 2)]).collect():
            common[r[0]] = r[1:]
        known = replace(known, levels=(*known.levels, Level(np.array([0.0, *discounts, 1.0]), common)))
        rows = rows.unionByName(answers.select("group", "data"), allowMissingColumns=True)

    def score(table: pa.Table) -> pa.Table:
        group = merged(table)
        c, starts = group["c"][group["places"]], np.cumsum(group["lengths"]) - group["lengths"]
        plain = np.log10((c + ADDED) / (known.tokens + ADDED * (known.distinct + 1)))
        p, *_ = probabilities(group, known, list(levels_of(group, known, levels)))
        each = [group["lengths"], *(np.add.reduceat(x, starts) for x in ((c > 0).astype(int), plain, np.log10(p)))]
        ids = next(x for x in table["ids"] if x.is_valid).values
        out = pa.table([ids, *each], ["id", "n_tokens", "n_known", "base_score", "score"])
        return out.filter(pa.array(group["ask"]))

    kind = groups.schema["ids"].dataType.elementType.simpleString()
    found = rows.groupBy("group").applyInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return found.groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    )


class Model:
    """A model of tokens whose histories are given, as ``neighbours`` lists them."""

    def __init__(self, seen: DataFrame):
        """``seen`` has a row for every token of the training texts: its histories, from the shortest, and ``w``."""
        self.seen = seen

    def score(self, texts: DataFrame) -> DataFrame:
        """Per ``id`` of ``texts`` (``id``, histories, ``w``): tokens, known tokens, plain and model score."""
        columns = self.seen.columns
        kind = texts.schema["id"].dataType
        learned = self.seen.select(F.lit(None).cast(kind).alias("id"), F.lit(True).alias("learn"), F.lit(False).alias("ask"), *columns)
        rows = learned.union(texts.select("id", F.lit(False), F.lit(True), *columns))
        return scores(grouped(rows), len(columns) - 1)


def text_scores(documents: DataFrame, text: str, key: str, training: Column) -> DataFrame:
    """Scores of all texts under a model of three tokens, learned from those where ``training`` holds."""
    learn = F.coalesce(training, F.lit(False)).alias("learn")
    rows = documents.select(F.col(key).alias("id"), learn, F.lit(True).alias("ask"), F.col(text).alias("text"))
    return scores(grouped(rows), 2)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    scored = text_scores(read_table(spark, data_dir, "documents"), "text", "doc_id", fold("doc_id", 10) != 0)
    held_out = (fold("id", 10) == 0).alias("held_out")
    return scored.select(F.col("id").alias("doc_id"), held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
