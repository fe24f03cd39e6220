"""A Merkle manifest of a dataset: one digest that fixes every row, and proofs for single rows.

Rows of a group (a language, say) are the leaves of a tree in the order of their key; eight
neighbours at a time are hashed into their parent, up to one root per group, and the groups'
roots are hashed in the same way into the dataset's root. Whoever holds that root can check
one row with the digests beside its way up, without the other rows.

Only every second level is stored. A proof needs the levels between too: they are computed
again from the stored level below, one aligned subtree of 64 nodes at a time, give their
digests to the rows of that subtree, and are dropped.

Defined cases: null values have their own mark and differ from empty ones; the null group
comes first; rows that share a key are ordered by their digests, and equal rows stand side by
side; a group of one row is its own root; an empty table has no root and no proofs.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.words import numbered, staged

#: Children of a node, as a power of two.
FAN_BITS = 3
FAN = 1 << FAN_BITS


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(fields: Sequence[str]) -> Column:
    """The digest of a row: every field's length in UTF-8 bytes and its text, or ``-`` for null."""

    def marked(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(marked, fields)))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """``runs`` of each aligned subtree of 64 nodes: eight members each, and their parent's digest.

    In a tree that ends below, the level above repeats its only node.
    """
    placed = nodes.withColumn("subtree", F.shiftright("position", 2 * FAN_BITS)).repartition("tree", "subtree")
    member = F.struct("position", *[c for c in nodes.columns if c not in ("tree", "total", "position")])
    run = placed.groupBy("tree", "subtree", F.shiftright("position", FAN_BITS).alias("run")).agg(
        F.array_sort(F.collect_list(member)).alias("members"), F.first("total").alias("total")
    )
    parent = F.when(F.col("total") > 1, digest(_joined(F.col("members.digest")))).otherwise(F.col("members.digest")[0])
    return run.groupBy("tree", "subtree").agg(
        F.array_sort(F.collect_list(F.struct("run", parent.alias("parent"), "members"))).alias("runs"),
        F.first("total").alias("total"),
    )


def _next_level(nodes: DataFrame) -> DataFrame:
    """The nodes two levels above, one per subtree."""
    parents = F.col("runs.parent")
    return _subtrees(nodes).select(
        "tree",
        F.col("subtree").alias("position"),
        F.ceil(F.col("total") / FAN**2).alias("total"),
        F.when(F.col("total") > FAN, digest(_joined(parents))).otherwise(parents[0]).alias("digest"),
    )


def _siblings(digests: Column, place: Column) -> Column:
    """What stands left and right of a place among the digests of one run."""
    return F.struct(
        _joined(F.slice(digests, F.lit(1), place)).alias("left"),
        _joined(F.slice(digests, place + 2, F.lit(FAN))).alias("right"),
    )


def _with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to each node its ``path``: the siblings at every level from itself to the root.

    ``above`` has the paths of the nodes two levels higher, which are this level's subtrees.
    """
    upper = above.select("tree", F.col("position").alias("subtree"), F.col("path").alias("upper"))
    runs = _subtrees(nodes).join(upper, ["tree", "subtree"])
    runs = runs.select("tree", "total", "upper", F.col("runs.parent").alias("parents"), F.posexplode("runs").alias("place", "run"))
    second = F.when(F.col("total") > FAN, _siblings(F.col("parents"), F.col("place")))
    members = runs.select(
        "tree", "total", "upper", second.alias("second"), F.col("run.members.digest").alias("digests"),
        F.posexplode("run.members").alias("place", "member"),
    )
    first = F.when(F.col("total") > 1, _siblings(F.col("digests"), F.col("place")))
    own = F.array_compact(F.array(first, "second"))
    return members.select("tree", "member.*", F.concat(own, "upper").alias("path"))


@dataclasses.dataclass
class Tree:
    """The stored levels of trees, leaves first; the last has one node per tree."""

    levels: list[DataFrame]

    @classmethod
    def over(cls, leaves: DataFrame, name: str) -> Tree:
        """``leaves`` has ``tree``, ``position``, ``total``, ``digest``, and any columns that go with a leaf."""
        levels = [leaves]
        widest = leaves.agg(F.max("total")).first()[0] or 0
        while widest > 1:
            nodes = levels[-1].select("tree", "position", "total", "digest")
            levels.append(staged(_next_level(nodes), name))
            widest = -(-widest // FAN**2)
        return cls(levels)

    def paths(self, above: DataFrame) -> DataFrame:
        """Every leaf with its path; ``above`` has ``tree`` and the ``path`` that goes on from its root."""
        found = self.levels[-1].join(above, "tree")
        for nodes in reversed(self.levels[:-1]):
            found = _with_paths(nodes, found)
        return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def audit(
    documents: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group: str = "lang",
    key: str = "doc_id",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the manifest and check every row, as it was received, against the root.

    ``received`` names the columns that hold fields as they arrived, where these may differ
    from the original ones. Returns ``key``, ``leaf``, ``subroot``, ``root``, ``path`` (siblings
    level by level), ``folded_root`` and ``verified``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    arrived = [(received or {}).get(f, f) for f in fields]
    rows = staged(
        documents.select(
            F.col(key).alias("key"), tree.alias("tree"), row_digest(fields).alias("digest"), row_digest(arrived).alias("received")
        ),
        "manifest-rows",
    )
    leaves = staged(numbered(rows, "tree", ["key", "digest"], "manifest-order"), "manifest-leaves")
    groups = Tree.over(leaves, "manifest-levels")
    subroots = groups.levels[-1].select("tree", F.col("digest").alias("subroot"))
    # One row per group from here to the root.
    everything = Window.partitionBy()
    tops = staged(
        subroots.select(
            F.lit("").alias("tree"),
            (F.row_number().over(Window.orderBy("tree")) - 1).alias("position"),
            F.count("*").over(everything).alias("total"),
            F.col("subroot").alias("digest"),
            F.col("tree").alias("group"),
        ),
        "manifest-groups",
    )
    dataset = Tree.over(tops, "manifest-top")
    top = dataset.levels[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    start = documents.sparkSession.createDataFrame([("", [])], "tree string, path array<struct<left:string,right:string>>")
    above = dataset.paths(start).select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"))
    proven = groups.paths(above.select("tree", "path")).join(above.select("tree", "subroot"), "tree")
    checked = proven.withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return checked.select(
        F.col("key").alias(key),
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        "path",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def path_digest(path: Column) -> Column:
    """One digest over a path's siblings, from the row to the root."""
    return digest(_joined(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"]))))
