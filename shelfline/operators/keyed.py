"""Keyed and global aggregates over key/value pairs, and the cogroup of two sides.

Sums are exact and returned as 64-bit integers; a sum beyond that range is null, so that one
key's amounts never stop the others. Every aggregate here is declarative, so Spark combines
partial results map-side before the shuffle and a hot key reaches the final
aggregate as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_sum(value: Column | str) -> Column:
    """Sum of 64-bit integers, null where it needs more than 64 bits."""
    wide = (F.col(value) if isinstance(value, str) else value).cast("decimal(19,0)")
    return F.sum(wide).try_cast("bigint")


def sum_count_by_key(df: DataFrame, key: str, value: str, sum_name: str = "sum", count_name: str = "count") -> DataFrame:
    """(sum, count) of non-null values per key, never divided into a mean."""
    v = F.col(value).cast("bigint")
    return df.where(v.isNotNull()).groupBy(key).agg(exact_sum(v).alias(sum_name), F.count(F.lit(1)).alias(count_name))


def sum_count(df: DataFrame, value: str, sum_name: str = "sum", count_name: str = "count") -> DataFrame:
    """One row: 64-bit sum and count of non-null values; (0, 0) when there are none."""
    v = F.col(value).cast("bigint")
    total = F.when(F.count(v) > 0, exact_sum(v)).otherwise(F.lit(0).cast("bigint"))
    return df.agg(total.alias(sum_name), F.count(v).alias(count_name))


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """One row per key of either side with both sides' values as sorted lists.

    A side without values gives an empty list; null keys form their own group and
    null values are kept. The two sides are tagged and unioned, then grouped once,
    so the whole cogroup costs a single shuffle.
    """
    lt = left.schema[left_value].dataType.simpleString()
    rt = right.schema[right_value].dataType.simpleString()
    # Wrapping values in a struct keeps nulls through collect_list.
    l_side = left.select(
        F.col(key).alias("key"),
        F.struct(F.col(left_value).alias("v")).alias("__l"),
        F.lit(None).cast(f"struct<v:{rt}>").alias("__r"),
    )
    r_side = right.select(
        F.col(key).alias("key"),
        F.lit(None).cast(f"struct<v:{lt}>").alias("__l"),
        F.struct(F.col(right_value).alias("v")).alias("__r"),
    )
    grouped = l_side.unionByName(r_side).groupBy("key").agg(
        F.sort_array(F.collect_list("__l")).alias("__ls"), F.sort_array(F.collect_list("__r")).alias("__rs")
    )
    return grouped.select(
        F.col("key").alias(key),
        F.transform("__ls", lambda s: s["v"]).alias("left"),
        F.transform("__rs", lambda s: s["v"]).alias("right"),
    )
