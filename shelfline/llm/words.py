"""Words, stable document hashes and staged tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.workspace import run_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(c: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def word_count(c: Column | str) -> Column:
    """Number of words in a text; null and white space have none."""
    return F.regexp_count(text_or_empty(c), F.lit(WORD)).cast("long")


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold number: crc32 of the key as text, modulo ``folds``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.crc32(k.cast("string").cast("binary")) % folds


#: Whether Spark removes a query's shuffle files once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, by: Sequence[str] = (), codec: str | None = None) -> DataFrame:
    """Write ``df`` once into the shared folder, in a folder per value of ``by``, and read it back.

    Later steps then read a small table instead of repeating the work, and a lost
    executor costs a re-read, not a recomputation. The shuffle files of the write are
    of no use after it and go at once, so that executors' disks hold one step's data.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, name), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.partitionBy(*by).parquet(path, compression=codec)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str, codec: str | None = None) -> DataFrame:
    """Add each row's ``position`` in its ``group`` (from 0, by ``order``) and the group's ``total``.

    Rows are dealt by ranges of (group, order), so one group that holds most rows is still
    spread over all tasks; only the number of rows per range and group goes through a window.
    ``group`` must not be null.
    """
    keys = [group, *order]
    placed = staged(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()),
        name,
        codec=codec,
    ).withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy(group, "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        group,
        "range",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("total"),
    )
    joined = placed.join(ranges, [group, "range"])
    return joined.select(*rows.columns, (F.col("place") + F.col("shift")).alias("position"), "total")
