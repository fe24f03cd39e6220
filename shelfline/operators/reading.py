"""What readers of the app do after one event: other resources they read, and recovery from errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.actions import unique

READ_EVENTS = ("read", "download")
#: Resources of one reader that a task pairs with each other at most, per side.
CHUNK = 256
DAY_MS = 86_400_000


def readers(ev: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``resource_name`` of reads and downloads."""
    read = ev.where(F.col("event_name").isin(*READ_EVENTS) & F.col("user_id").isNotNull() & F.col("resource_name").isNotNull())
    return read.select("user_id", "resource_name").distinct()


def also_read(read: DataFrame, most: int = 10) -> DataFrame:
    """For every resource, the ``most`` others that share the most readers with it.

    A reader's resources are cut into chunks, and each pair of chunks is a row of its own, dealt
    out over all tasks: a reader of very many resources is never paired up in one place. Pairs are
    counted per task before they are exchanged.
    """
    chunked = read.join(
        read.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks")).where("chunks > 0"), "user_id"
    )
    chunk = F.pmod(F.xxhash64("resource_name"), "chunks").cast("int")
    lists = chunked.groupBy("user_id", chunk.alias("chunk")).agg(F.collect_list("resource_name").alias("names"))
    other = lists.select("user_id", F.col("chunk").alias("other_chunk"), F.col("names").alias("others"))
    pairs = lists.join(other, "user_id").repartition("user_id", "chunk", "other_chunk")
    pairs = pairs.select("others", F.explode("names").alias("resource_name")).select("resource_name", F.explode("others").alias("other_name"))
    shared = pairs.where("resource_name <> other_name").groupBy("resource_name", "other_name").agg(F.count(F.lit(1)).alias("shared_readers"))
    best = Window.partitionBy("resource_name").orderBy(F.desc("shared_readers"), "other_name")
    ranked = shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("resource_name", "rank", "other_name", "shared_readers")


def error_recovery(ev: DataFrame, slot_ms: int = DAY_MS) -> DataFrame:
    """For every failed action, the milliseconds until the same user succeeded with the same resource.

    The events of a user, action and resource are read once in order of time, last first, and carry
    along the earliest success so far. They are dealt by ``slot_ms`` of time as well, so a very active
    user is spread over many tasks; what follows in later slots comes from one row per slot.

    An action and its errors share a task from the start, so events are exchanged once for all steps
    within a slot. Only errors name their message: repeats of a success change nothing, and repeats of
    an error are dropped at the end.
    """
    columns = ["user_id", "event_name", "resource_name", "produce_time"]
    timed = ev.where("user_id IS NOT NULL AND produce_time IS NOT NULL AND event_name IS NOT NULL")
    message = F.when(F.col("event_name").endswith("_error"), F.struct("topic", "partition", "offset"))
    dealt = timed.select(
        "user_id", "event_name", "produce_time", message.alias("message"), F.struct("resource_name").alias("resource"),
        F.regexp_replace("event_name", "(_error)+\\z", "").alias("family"), F.floor(F.col("produce_time") / slot_ms).alias("slot"),
    ).repartition("user_id", "family", "resource", "slot")
    # Every event may be what an error waits for; an error also asks.
    waited = F.struct(F.col("event_name").alias("action"), F.lit(False).alias("asks"))
    asking = F.struct(F.regexp_replace("event_name", "_error\\z", "").alias("action"), F.lit(True).alias("asks"))
    roles = F.when(F.col("message").isNotNull(), F.array(asking, waited)).otherwise(F.array(waited))
    rows = dealt.select("*", F.explode(roles).alias("role")).select(*dealt.columns, "role.*")
    key = ["user_id", "action", "resource"]
    success = F.min(F.when(~F.col("asks"), F.col("produce_time")))
    slots = rows.groupBy(*key, "family", "slot").agg(success.alias("first"), F.max("asks").alias("asked"))
    after = Window.partitionBy(*key).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    later = slots.withColumn("later", F.min("first").over(after)).where("asked AND later IS NOT NULL").select(*key, "slot", "later")
    within = Window.partitionBy(*key, "family", "slot").orderBy(F.desc("produce_time")).rangeBetween(Window.unboundedPreceding, -1)
    asked = rows.withColumn("next", success.over(within)).where("asks").join(later, [*key, "slot"], "left").select("*", "message.*", "resource.*")
    found = unique(asked, *key, "family", "slot", *columns, "next", "later")
    return found.select("partition", "offset", *columns, (F.coalesce("next", "later") - F.col("produce_time")).alias("recovery_ms"))
