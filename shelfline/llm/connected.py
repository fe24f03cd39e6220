"""Connected components of a table of links, by alternating star contractions.

Each round hangs every node's neighbours under the smallest node it knows, first the
larger ones, then the smaller ones; after a few rounds (logarithmic in the longest chain)
every node hangs directly under its component's smallest member. Minima are aggregated
before they are joined back, so a node with very many links is never gathered in a task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.words import staged


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected to) for every linked node.

    ``links`` has two id columns ``a`` and ``b`` of one type. Links of a node to itself
    and nulls are ignored; repeated links change nothing.
    """
    edges = staged(_ordered(links.where(F.col("a") != F.col("b"))), "components")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = staged(
            _ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))),
            "components",
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Every link once, from its larger to its smaller node."""
    pair = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pair.where(F.col("a") != F.col("b")).distinct()


def local_groups(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of one task, the smallest id it is connected to by the pairs ``i, j`` of rows."""
    label = ids.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (label == before).all():
            return label
