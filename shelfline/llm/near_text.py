"""Near-duplicate texts by consistent weighted sampling, banded and verified.

A text is the multiset of its five-word shingles, weighted by TF-IDF: every occurrence
counts, and shingles that many documents share count a little less. Improved consistent
weighted sampling draws from that multiset so that two texts draw the same sample with a
probability equal to their weighted Jaccard similarity. Three samples make a band; texts
that agree in a band are candidates, and a candidate pair is linked when its exact
weighted Jaccard similarity reaches the threshold. Linked texts form a class.

Equal texts are one text from the start, however many copies there are. Inside a band's
bucket every text is first compared with its most typical text. Buckets whose texts are not
yet in one class are then compared in full: they are cut into blocks, each pair of blocks is
a task that multiplies matrices of texts and shingles, and only links between classes come
back, at most one per text. So no link is missed, and no list of pairs is ever written.

At similarity 0.8 the default 10 bands of 3 miss one pair in 1,300, at 0.9 one in 4
million.

Defined cases: a text of one to four words is one shingle; texts without words (null, empty,
white space) resemble nothing and stay alone; repeated rows share a class; ties keep the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.connected import components, local_groups
from shelfline.llm.words import WORD, staged, text_or_empty
from shelfline.sources.tables import read_table

SHINGLE = 5
#: Document frequencies are counted in this many hashed cells, whatever the corpus size.
CELL_BITS = 16
#: By how much at most a shingle's weight falls when every document has it.
DAMPING = 0.1
#: Most texts, and bytes of shingles, of one bucket that a task takes from each side.
BLOCK, BLOCK_BYTES = 1024, 32_000_000
#: Sums in another order may differ by this much.
ROUNDING = 1e-9
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def elements(words: pa.ListArray, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The shingle occurrences of each text (a list of word hashes), and each text's first position.

    An element is 32 bits: the shingle's frequency cell, then a hash of the shingle and of
    how often it occurred before. The elements of a text are distinct.
    """
    offsets = words.offsets.to_numpy().astype(np.int64)
    flat = words.values.to_numpy().view(np.uint64)
    length = np.diff(offsets)
    count = np.where(length > 0, np.maximum(length - shingle + 1, 1), 0)
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(int(count.sum())) - first[text] + offsets[:-1][text]
    hashed = np.zeros(len(at), np.uint64)
    padded = np.concatenate((flat, np.zeros(shingle, np.uint64)))
    for k in range(shingle):
        inside = (length[text] > k) if shingle > 1 else True
        hashed = _mix(hashed * _ODD + np.where(inside, padded[at + k], np.uint64(k)))
    key = np.sort((text.astype(np.uint64) << np.uint64(44)) | (hashed >> np.uint64(20)))
    new = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.zeros(0, bool)
    run = np.flatnonzero(new)
    seen_before = np.arange(len(key)) - np.repeat(run, np.diff(np.concatenate((run, [len(key)]))))
    cell = (key >> np.uint64(44 - CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)
    own = key & np.uint64((1 << 44) - 1)  # the shingle without its text's number
    rest = _mix(own * _ODD + seen_before.astype(np.uint64)) >> np.uint64(32 + CELL_BITS)
    return ((cell << np.uint64(32 - CELL_BITS)) | rest).astype(np.uint32), first


def word_hashes(text: Column | str) -> Column:
    """The words of a text as 64-bit hashes."""
    return F.transform(F.regexp_extract_all(text_or_empty(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _slices(batch: pa.RecordBatch, most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``words`` lists hold about ``most`` words; a longer text stands alone."""
    upto = batch["words"].offsets.to_numpy()[1:] // most
    cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(batch)]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        part = batch.slice(begin, end - begin)
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in part.columns], names=part.schema.names)


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """IDF weight of every frequency cell, from all rows of ``texts`` (with ``words``).

    Each task adds up its texts' cells before anything is shuffled; the driver gets one
    number per cell. What unrelated shingles put into a cell by chance is subtracted. A
    shingle in up to one of 100 texts weighs 1; from there the weight falls with the
    logarithm of its share, to ``1 - DAMPING`` for a shingle in all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            for part in _slices(batch):
                found, first = elements(part["words"])
                text = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(np.append(first, len(found))))
                once = np.unique((text << CELL_BITS) | (found >> np.uint32(32 - CELL_BITS)).astype(np.int64))
                total += np.bincount(once & ((1 << CELL_BITS) - 1), minlength=1 << CELL_BITS)
                n += len(part)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1)), pa.array(np.append(total[cells], n))], names=["cell", "n"])

    rows = texts.select("words").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    counts = np.zeros((1 << CELL_BITS) + 1)
    for cell, n in rows:
        counts[cell] = n
    texts_seen, counts = max(counts[-1], 1.0), counts[:-1]
    share = np.clip((counts - np.median(counts)) / texts_seen, 0.01, 1.0)
    return (1 - DAMPING * np.log(share / 0.01) / np.log(100)).astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling with ``samples`` independent draws.

    For element ``e`` of weight ``w``, a draw has ``r, c ~ Gamma(2, 1)`` and
    ``b ~ Uniform(0, 1)``, functions of the element alone, read from tables of quantiles by
    bits of its hash. With ``t = floor(ln w / r + b)``, the element that minimises
    ``ln c - r (t - b) - r`` is sampled, together with its ``t``.
    """

    def __init__(self, samples: int, weights: np.ndarray):
        self.samples, self.log_weights = samples, np.log(weights)
        # Quantiles of Gamma(2, 1) at the middle of 2^16 equal steps, by its distribution function.
        x = np.concatenate((np.geomspace(1e-4, 0.1, 50_000, endpoint=False), np.linspace(0.1, 25, 400_000)))
        quantile = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x)
        self.gamma, self.log_gamma = quantile.astype(np.float32), np.log(quantile).astype(np.float32)

    def __call__(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A row of samples for each text; texts must not be empty."""
        log_w = self.log_weights[found >> np.uint32(32 - CELL_BITS)]
        size = np.diff(np.append(first, len(found)))
        out = np.empty((len(first), self.samples), np.uint64)
        wide = found.astype(np.uint64)
        for k in range(self.samples):
            bits = _mix((wide + np.uint64((k + 1) << 33)) * _ODD)
            r = self.gamma[bits & np.uint64(0xFFFF)]
            b = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2.0**-16)
            t = np.floor(log_w / r + b)
            value = self.log_gamma[(bits >> np.uint64(32)) & np.uint64(0xFFFF)] - r * (t - b + 1)
            # Quantiles repeat; the hash's last bits decide between equal ones.
            value = value.astype(np.float64) + (bits >> np.uint64(48)).astype(np.float64) * 1e-12
            least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, first), size))
            chosen = least[np.searchsorted(least, first)]
            out[:, k] = _mix(wide[chosen] * _ODD + t[chosen].astype(np.int64).view(np.uint64))
        return out


def band_keys(texts: DataFrame, weights: np.ndarray, bands: int, rows: int) -> DataFrame:
    """``id``, ``copy`` and ``bands`` (one key per band); the last two are null for texts without words."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(bands * rows, weights)
        for batch in batches:
            for part in _slices(batch):
                worded = pa.array(np.diff(part["words"].offsets.to_numpy()) > 0)
                alone = part.filter(pc.invert(worded))["id"]
                yield pa.RecordBatch.from_pydict({"id": alone, "copy": pa.nulls(len(alone), pa.binary()), "bands": pa.nulls(len(alone), pa.list_(pa.int64()))})
                part = part.filter(worded)
                if not len(part):
                    continue
                samples = sampler(*elements(part["words"])).reshape(len(part), bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(part), bands))
                for r in range(rows):
                    keys = _mix(keys * _ODD + samples[:, :, r])
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * bands)
                keys = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["id"], part["copy"], keys], names=["id", "copy", "bands"])

    return texts.mapInArrow(draw, "id long, copy binary, bands array<long>")


def similarity(a: Column, b: Column, weights: np.ndarray) -> Column:
    """Weighted Jaccard similarity of two texts' elements (sorted 32-bit integers, as binary)."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.empty(len(left))
        for i in range(len(left)):
            x, y = (np.frombuffer(s[i].as_buffer(), np.uint32) for s in (left, right))
            both = np.concatenate((x, y))
            both.sort()
            shared = both[1:][both[1:] == both[:-1]]
            inside = weights[shared >> np.uint32(32 - CELL_BITS)].sum(dtype=np.float64)
            out[i] = inside / (weights[both >> np.uint32(32 - CELL_BITS)].sum(dtype=np.float64) - inside)
        return pa.array(out)

    return jaccard(a, b)


def _elements_of(texts: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                found, first = elements(part["words"])
                packed = [x.tobytes() for x in np.split(found, first[1:])]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(packed, pa.binary())], names=["id", "elements"])

    return texts.select("id", "words").mapInArrow(pack, "id long, elements binary")


def _pairs(rows: DataFrame, one: str, two: str) -> DataFrame:
    return rows.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def _between_classes(weights: np.ndarray, threshold: float, columns: int = 4096):
    """Compare two blocks of texts; link each text to the smallest one it is connected to outside its class."""

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        ids, classes, block = (rows[c].to_numpy() for c in ("id", "class", "block"))
        one, two = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        texts = [np.frombuffer(x.as_buffer(), np.uint32) for chunk in rows["elements"].chunks for x in chunk]
        found, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        total = np.bincount(text, weights[found >> np.uint32(32 - CELL_BITS)], len(texts))
        # Shingles of a single text add to its weight alone; the others become columns.
        shingles, at, texts_with = np.unique(found, return_inverse=True, return_counts=True)
        common = np.flatnonzero(texts_with > 1)
        order = np.flatnonzero(texts_with[at] > 1)
        order = order[np.argsort(at[order], kind="stable")]
        text, at = text[order], np.searchsorted(common, at[order])
        weight = weights[shingles[common] >> np.uint32(32 - CELL_BITS)].astype(np.float64)
        inside = np.zeros((len(one), len(two)))
        for begin in range(0, len(common), columns):
            part = slice(*np.searchsorted(at, (begin, begin + columns)))
            has = np.zeros((len(texts), min(columns, len(common) - begin)))
            has[text[part], at[part] - begin] = 1.0
            inside += (has[one] * weight[begin : begin + columns]) @ has[two].T
        alike = inside >= (threshold - ROUNDING) * (total[one][:, None] + total[two] - inside)
        i, j = np.nonzero(alike & (classes[one][:, None] != classes[two]))
        low = local_groups(one[i], two[j], ids)
        new = low != ids
        return pa.table({"a": low[new], "b": ids[new]})

    return link


def near_classes(
    documents: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    threshold: float = 0.8,
    bands: int = 10,
    rows: int = 3,
) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id of its class) for every row of ``documents``."""
    t = text_or_empty(text)
    copy = F.unhex(F.md5(t.cast("binary"))).alias("copy")
    texts = documents.select(F.col(key).cast("long").alias("id"), copy, word_hashes(text).alias("words"))
    weights = shingle_weights(texts)
    sketches = staged(band_keys(texts, weights, bands, rows), "near-text-bands")
    # One row per distinct text, under its smallest id.
    worded = sketches.where("copy IS NOT NULL")
    distinct = worded.groupBy("copy").agg(F.min("id").alias("id"), F.min("bands").alias("bands"))
    buckets = distinct.select("id", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(buckets.join(sizes, "band"), "near-text-buckets")
    # The text whose buckets are fullest is the most typical of its group: most likely
    # the one that the others were copied from. It leads every bucket it is in.
    typical = shared.groupBy("id").agg(F.sum("n").alias("typical"))
    leaders = shared.join(typical, "id").groupBy("band").agg(F.min(F.struct(-F.col("typical"), "id")).getField("id").alias("leader"))
    led = shared.select("band", "id").join(leaders, "band").where(F.col("leader") != F.col("id"))
    tested = staged(_pairs(led, "leader", "id"), "near-text-pairs")
    wanted = typical.select("id").hint("merge")
    vectors = staged(_elements_of(texts).join(wanted, "id", "left_semi"), "near-text-elements")

    def linked(pairs: DataFrame) -> DataFrame:
        left = vectors.select(F.col("id").alias("a"), F.col("elements").alias("x")).hint("merge")
        right = vectors.select(F.col("id").alias("b"), F.col("elements").alias("y")).hint("merge")
        alike = similarity(F.col("x"), F.col("y"), weights) >= threshold - ROUNDING
        return staged(pairs.join(left, "a").join(right, "b").where(alike).select("a", "b"), "near-text-links")

    first = linked(tested)
    classes = staged(components(first), "near-text-classes")
    placed = staged(
        shared.join(classes, "id", "left").select("band", "id", F.coalesce("component", "id").alias("class")),
        "near-text-placed",
    )
    # Buckets whose texts are all in one class by now are done.
    open_ = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = placed.join(open_.select("band"), "band", "left_semi").join(vectors.hint("merge"), "id")
    extent = F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("elements")) / BLOCK_BYTES)
    blocks = staged(rest.groupBy("band").agg(F.ceil(extent).cast("int").alias("blocks")), "near-text-blocks")
    sides = (
        rest.join(blocks, "band")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    )
    compared = sides.select("band", "left", "right", "id", "class", "block", "elements").groupBy("band", "left", "right")
    second = staged(compared.applyInArrow(_between_classes(weights, threshold), "a long, b long").distinct(), "near-text-links")
    classes = components(first.union(second)).withColumnRenamed("component", "class_id")

    copies = distinct.select("copy", "id").join(classes, "id", "left")
    copies = copies.select("copy", F.coalesce("class_id", "id").alias("class_id"))
    alone = sketches.where("copy IS NULL").select("id", F.col("id").alias("class_id"))
    return worded.select("id", "copy").join(copies, "copy").select("id", "class_id").union(alone)


def without_near_copies(documents: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The documents of smallest id in each class, columns unchanged. Rows of one id stay or go together."""
    classes = near_classes(documents, text, key, **options)
    dropped = classes.where("id <> class_id").select(F.col("id").alias(key))
    return documents.join(dropped, key, "left_anti").select(*documents.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document is the one to keep."""
    classes = near_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
