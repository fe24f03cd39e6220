"""Near-duplicate embeddings by p-stable hashing, checked by exact cosine.

Vectors are normalised and projected on random Gaussian directions; a projection is cut
into steps of a fixed width, and several steps together name a bucket. Near vectors share
a bucket in at least one of several tables. Inside a bucket every pair is compared in double precision.

A pair is counted in the first table in which it meets, so no list of pairs is ever
exchanged: a bucket returns, for each of its vectors, how many others it is linked with and
the smallest of its linked group there. Large buckets are cut into blocks, and each pair of
blocks is its own task. Equal vectors are one vector with a number of copies.

The number of steps per bucket follows the number of vectors, so that chance neighbours
per bucket stay about ``CHANCE``; the number of tables follows from it, so that a pair at
the threshold is missed with probability ``MISS`` at any size.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite components
link with nothing; vectors of different lengths are never compared; rows that repeat an id
each count as a vector of that id; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.connected import components, local_groups
from shelfline.llm.spans import bind
from shelfline.llm.words import staged
from shelfline.sources.tables import read_table

CHANCE = 100
MISS = 0.001
#: Width of a step on a projection of unit vectors.
WIDTH = 2.0
#: Most vectors of one bucket that a task takes from each side.
BLOCK = 2048


def meeting_probability(distance: float, width: float = WIDTH) -> float:
    """That two points at a Euclidean distance fall into one step of a random projection."""
    r = width / distance
    tail = math.erfc(r / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(vectors: int, threshold: float) -> tuple[int, int]:
    """Steps per bucket and tables for a number of vectors. Unrelated unit vectors lie sqrt(2) apart."""
    near, far = (meeting_probability(math.sqrt(2 - 2 * c)) for c in (min(threshold, 0.9999), 0.0))
    steps = max(2, math.ceil(math.log(max(vectors, 1) / CHANCE) / -math.log(far))) if vectors > CHANCE else 2
    return steps, math.ceil(math.log(MISS) / math.log1p(-(near**steps)))


def _bucketed(vectors: DataFrame, steps: int, tables: int, seed: int) -> DataFrame:
    def hash_batches(batches):
        directions: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            lists = batch["vector"]
            for size in np.unique(_lengths(lists)).tolist():
                part = batch.filter(pa.array(_lengths(lists) == size))
                if size not in directions:
                    rng = np.random.default_rng([seed, size])
                    directions[size] = rng.normal(size=(size, tables * steps)), rng.uniform(0, WIDTH, tables * steps)
                a, b = directions[size]
                x = part["vector"].flatten().to_numpy().reshape(-1, size)
                step = np.floor((x @ a + b) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(x), tables, steps)
                keys = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(size << 20), (len(x), tables))
                for k in range(steps):
                    keys = (keys ^ step[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    keys = keys ^ (keys >> np.uint64(32))
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * tables)
                keys = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["copies"], part["vector"], keys], names=["id", "copies", "vector", "keys"]
                )

    return vectors.mapInArrow(hash_batches, "id long, copies long, vector array<double>, keys array<long>")


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def _linked(threshold: float):
    def link(key: tuple, rows: pa.Table) -> pa.Table:
        table, left, right = key[0].as_py(), key[2].as_py(), key[3].as_py()
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        x = np.stack(rows["vector"].to_pandas().to_numpy())
        keys = np.stack(rows["keys"].to_pandas().to_numpy())[:, :table]
        one, two = np.flatnonzero(block == left), np.flatnonzero(block == right)
        i, j = np.nonzero(x[one] @ x[two].T >= threshold)
        i, j = one[i], two[j]
        if left == right:
            i, j = i[i < j], j[i < j]
        new = np.ones(len(i), bool)  # pairs that did not meet in an earlier table
        for t in range(table):
            new &= keys[i, t] != keys[j, t]
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        group, some = local_groups(i, j, ids), links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "group": group[some]})

    return link


def vector_links(
    embeddings: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    threshold: float = 0.95,
    seed: int = 29,
) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` for every row of ``embeddings``."""
    v = F.col(vector).cast("array<double>")
    # Divided by its largest component, a vector of any finite size has a finite sum of squares;
    # null components make that sum null, and those that are not finite leave no vector at all.
    scaled = bind(
        F.array_max(F.transform(v, F.abs)),
        lambda most: F.when((most > 0) & (most < float("inf")), F.transform(v, lambda x: x / most)),
    )
    rows = embeddings.select(F.col(key).cast("long").alias("id"), scaled.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.withColumn("squares", squares).withColumn("vector", F.when(F.col("squares").isNotNull(), F.col("vector")))
    distinct = (
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("squares").alias("squares"))
        .select("id", "copies", F.transform("vector", lambda x: x / F.sqrt("squares")).alias("vector"))
    )
    distinct = staged(distinct, "near-vectors")
    steps, tables = plan_tables(distinct.count(), threshold)
    bucketed = staged(_bucketed(distinct, steps, tables, seed), "near-vectors-keys")

    met = bucketed.select("id", F.posexplode("keys").alias("table", "bucket"))
    sizes = met.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sides = (
        bucketed.select("*", F.posexplode("keys").alias("table", "bucket"))
        .join(sizes, ["table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    )
    partial = staged(
        sides.groupBy("table", "bucket", "left", "right").applyInArrow(
            _linked(threshold), "id long, links long, group long"
        ),
        "near-vectors-links",
    )
    groups = components(partial.select(F.col("id").alias("a"), F.col("group").alias("b")))
    found = (
        distinct.select("id", "copies")
        .join(partial.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    firsts = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first"))
    linked = rows.where("vector IS NOT NULL").join(firsts, "vector").join(found, "first")
    alone = rows.where("vector IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", "component_id").union(alone)


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    found = vector_links(read_table(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
