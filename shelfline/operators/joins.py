"""Equi-joins whose larger side may hold very hot keys.

A key that holds a large share of one side (a monitoring account sending a
tenth of all actions) would put all its rows in one task of a shuffled join.
Here the hot keys are found first; their rows on the large side get a salt in
[0, salts) taken from a hash of a unique row key (so a retried task salts
exactly as before), and their rows on the small side are repeated once per
salt. The join runs on (key, salt): a hot key's work spreads over ``salts``
tasks, cold keys join as usual with salt 0, and every pair is produced once.
Which keys count as hot only affects speed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(sample: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the sampled rows (at most 1 / min_share keys)."""
    total = sample.count()
    if total == 0:
        return []
    threshold = max(1, int(total * min_share))
    rows = sample.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= threshold).collect()
    return [r[0] for r in rows]


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    hot: Sequence,
    row_key: Sequence[str],
    salts: int = 32,
) -> DataFrame:
    """Inner join ``large`` to ``small`` on ``large_key == small_key`` with hot keys salted.

    ``row_key`` names columns that identify a row of ``large``; its hash picks
    the salt. The result has the columns of both sides (without the salt).
    """
    if not hot or salts <= 1:
        return large.join(small, large[large_key] == small[small_key], "inner")
    is_hot_l = F.col(large_key).isin(list(hot))
    is_hot_s = F.col(small_key).isin(list(hot))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in row_key]), F.lit(salts)).cast("int")
    l = large.withColumn("__salt", F.when(is_hot_l, salt).otherwise(F.lit(0)))
    spread = F.when(is_hot_s, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    s = small.withColumn("__salt", F.explode(spread))
    joined = l.join(s, (l[large_key] == s[small_key]) & (l["__salt"] == s["__salt"]), "inner")
    return joined.drop(l["__salt"]).drop(s["__salt"])
