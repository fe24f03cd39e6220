"""Tokens of text lines, split on single spaces with Java's split rules.

Empty tokens between and before spaces are kept, trailing ones dropped:
``"b  c "`` gives ``b, '', c``; ``""`` gives one empty token; ``"  "`` none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import java_split


def tokens(c: Column | str) -> Column:
    """The tokens of a text column (array)."""
    return java_split(c, " ")


def line_tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per token: key, 0-based position, token."""
    return df.select(key, F.posexplode(tokens(text)).alias("pos", "token")).select(
        key, F.col("pos").cast("int").alias("pos"), "token"
    )


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Occurrences per distinct token; counts combine map-side before the shuffle."""
    return df.select(F.explode(tokens(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_tokens_approx(df: DataFrame, text: str, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct tokens, in one pass."""
    t = df.select(F.explode(tokens(text)).alias("t"))
    return t.agg(F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("t", rsd).alias("distinct_estimate"))


def containing(df: DataFrame, text: str, needle: str = "a") -> DataFrame:
    """Rows whose text contains ``needle``, case-sensitive, code point exact."""
    return df.where(F.col(text).contains(needle))
