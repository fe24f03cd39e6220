"""Mix sources to target weights by capped water-filling.

Every source is given a share of the corpus in proportion to its weight. A source
too small for its share is repeated at most ``max_epochs`` times; what it cannot
take is shared out again by weight until no source is above its cap. Whole
repetitions apply to every document of a source; the fraction that remains is a
seeded sample of its documents whose words come nearest to the target.

Defined cases: null sources form one source, ordered last; a null or empty text has
size 0 and takes no words; repeated rows are taken alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.words import staged, word_count
from shelfline.sources.tables import read_table

#: Bits of a document's hash that name its slot; a source's sample is cut inside one slot.
SLOT_BITS = 12


def _key(source: str) -> Column:
    """A source's name with a mark in front, so that the null source has a key too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~"))


def _draw(key: str, seed: int) -> Column:
    """A seeded position of a document in its source's sampling order (63 bits)."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 1)


def water_fill(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to its ``key`` and ``source_size``.

    Sources weigh ``weights`` in turn, in the order of their keys, repeating. In
    ascending order of cap over weight, the capped sources come first; the first
    source whose share stays under its cap fixes the level for all that follow. The
    windows hold one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1
    s = sources.withColumn("weight", F.element_at(cycle, turn.cast("int")))
    s = s.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    s = s.withColumn("ratio", F.col("cap") / F.col("weight"))
    earlier = Window.orderBy("ratio", "key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    s = s.withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return s.select("key", "source_size", target.alias("target"))


def sampling_plan(sized: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Per source key: size, target, whole repetitions, and where its sample ends.

    ``sized`` has ``key``, ``size`` and ``draw`` per document. Sizes are summed per
    (source, slot of the draw) first, and documents are ordered only inside the one
    slot where a source's sample ends, so a source that holds most of the corpus is
    never gathered in one place.
    """
    slot = F.shiftrightunsigned("draw", 63 - SLOT_BITS).alias("slot")
    slots = staged(sized.groupBy("key", slot).agg(F.sum("size").alias("words")), "mixing-slots")
    sources = water_fill(slots.groupBy("key").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(epochs))
    sources = sources.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))

    upto = F.sum("words").over(Window.partitionBy("key").orderBy("slot"))
    cut = (
        slots.withColumn("upto", upto)
        .join(sources, "key")
        .where((F.col("extra") > 0) & (F.col("upto") >= F.col("extra")))
        .groupBy("key")
        .agg(F.min(F.struct("slot", (F.col("extra") - F.col("upto") + F.col("words")).alias("missing"))).alias("cut"))
        .select("key", "cut.*")
    )
    # Documents join the sample in drawing order while they fit; then the one document
    # whose size comes nearest to what is still missing.
    within = F.sum("words").over(Window.partitionBy("key").orderBy("draw"))
    fitting = (
        sized.select("key", slot, "draw", "size")
        .join(cut, ["key", "slot"])
        .groupBy("key", "missing", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("within", within)
        .where(F.col("within") <= F.col("missing"))
        .groupBy("key")
        .agg(F.max("draw").alias("last"), F.max("within").alias("within"))
    )
    slot_start = F.shiftleft("slot", 63 - SLOT_BITS)
    missing = F.col("missing") - F.coalesce("within", F.lit(0))
    ends = staged(
        sources.join(cut, "key", "left")
        .join(fitting, "key", "left")
        .select(
            "key", "source_size", "target", "whole", missing.alias("missing"),
            F.coalesce("last", slot_start - 1, F.lit(-1)).alias("last"),
        ),
        "mixing-ends",
    )
    off = F.abs(F.col("size") - F.col("missing"))
    topping = (
        sized.join(ends.select("key", "missing", "last"), "key")
        .where((F.col("draw") > F.col("last")) & (off < F.col("missing")))
        .groupBy("key")
        .agg(F.min(F.struct(off.alias("off"), "draw")).getField("draw").alias("topping"))
    )
    return ends.join(topping, "key", "left").drop("missing")


def mix(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: float = 3.0,
    seed: int = 17,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``row`` (the ``keep`` columns, all by default), ``size``, ``source_size``, ``target``, ``copies``.

    ``copies`` is how often the mix takes the document: every whole repetition of its
    source, and one more if the seeded sample has it.
    """
    measures = [_key(source).alias("key"), word_count(text).alias("size"), _draw(key, seed).alias("draw")]
    row = F.struct(*(documents.columns if keep is None else keep)).alias("row")
    if keep is None:
        sized = staged(documents.select(*measures), "mixing-sizes")
        rows = documents.select(row, *measures)
    else:
        sized = rows = staged(documents.select(row, *measures), "mixing-sizes")
    plan = staged(sampling_plan(sized, weights, max_epochs), "mixing-plan")
    sampled = (F.col("draw") <= F.col("last")) | F.col("draw").eqNullSafe(F.col("topping"))
    copies = F.col("whole") + sampled.cast("long")
    return rows.join(plan, "key").select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, columns unchanged."""
    copies = F.sequence(F.lit(1), F.col("copies"))
    taken = mix(documents, **options).where(F.col("copies") > 0)
    return taken.select("row", F.explode(copies).alias("copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the default mix of sources takes."""
    mixed = mix(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
