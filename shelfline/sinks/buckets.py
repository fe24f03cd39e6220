"""Current tables in buckets: an upsert rewrites only the buckets it touches.

Rows are dealt to a fixed number of buckets by a hash of their key. A version of the table
(see :mod:`shelfline.sinks.manifest`) names the folder of each bucket. An upsert reads the
buckets its batch falls into, merges, writes them into a new folder and commits a version
that names it; the other buckets stay where they are. Old folders remain for readers that
started earlier, and an upsert that dies before its commit leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sinks.manifest import commit, latest

Merge = Callable[[DataFrame], DataFrame]


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_buckets(spark: SparkSession, table: str) -> DataFrame:
    """The table's newest version."""
    version, content = latest(spark, table)
    if not version:
        raise ValueError(f"{table} has no version yet")
    return _read(spark, sorted(set(content["folders"].values())), content["schema"])


def upsert_buckets(spark: SparkSession, table: str, batch: DataFrame, key: str, merge: Merge, buckets: int = 64) -> list[int]:
    """Merge ``batch`` into the table and return the buckets that were rewritten.

    ``merge`` turns old and new rows of some keys into their current rows. It must not depend on
    the order or number of times rows come in; then neither do the batches. ``buckets`` is fixed
    by the first upsert.
    """
    version, content = latest(spark, table)
    count = content.get("buckets", buckets)
    schema = content.get("schema") or ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
    bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    touched = sorted(r[0] for r in batch.select(bucket.alias("b")).distinct().collect())
    if not touched and version:
        return []
    old = content.get("folders", {})
    current = _read(spark, [old[str(b)] for b in touched if str(b) in old], schema)
    merged = merge(current.unionByName(batch.select(*current.columns)))
    folder = f"{table}/data-{uuid.uuid4().hex[:12]}"
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
    new = {str(b): f"{folder}/bucket={b}" for b in touched}
    commit(spark, table, version + 1, {"buckets": count, "schema": schema, "folders": old | new})
    return touched
