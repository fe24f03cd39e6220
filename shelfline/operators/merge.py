"""Keyed merges: keep one current row per key, latest version wins.

The winner per key is the greatest ``struct(order columns..., rest...)``; structs
compare field by field with nulls lowest, so ties on the time are broken by the
remaining columns deterministically. ``max`` over a struct is a declarative
aggregate: Spark pre-aggregates it map-side, so a key that holds a third of all
rows still reaches the shuffle as one row per task.

Because the winner is a pure maximum, merging batches in any order, or applying
a batch twice, gives the same table (max is associative, commutative and
idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest row by ``order`` then the other columns."""
    rest = [c for c in df.columns if c != key and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("__w")
    return df.groupBy(key).agg(winner).select(key, *[F.col("__w." + c).alias(c) for c in df.columns if c != key])


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``current`` keyed by ``key``; re-applying a batch is a no-op."""
    combined = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_key(combined, key, order)
