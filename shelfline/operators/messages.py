"""Envelope-level operators on topic messages (any topic, batch or stream).

A message is one distinct (topic, partition, offset): an archived copy may hold
exact repeats of a row, which count once, while a resend of the same payload at
another offset is another message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.sources.topics import ENVELOPE_KEY


def distinct_messages(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset) with the key and ``columns``.

    Rows that share the key are copies of one message, so a distinct over the key
    and only the columns a job needs removes repeats exactly. Grouping keys may be
    strings, so this plans as a hash aggregate, where keeping string payloads
    through ``dropDuplicates`` would force a sort-based one.
    """
    cols = list(ENVELOPE_KEY) + [c for c in (columns if columns is not None else feed.columns) if c not in ENVELOPE_KEY]
    return feed.select(*cols).distinct()


def value_text(c: str = "value") -> Column:
    """The message value as text (bytes taken as UTF-8)."""
    return F.col(c).cast("string")


def partition_offsets(feed: DataFrame) -> DataFrame:
    """Per partition: messages, offset range and broker-time range.

    Exact repeats are dropped by a partial aggregate on the message key before
    the per-partition totals, so a hot partition never funnels raw rows into one
    task: the second aggregate sees one row per message and combines map-side.
    """
    per_msg = feed.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return per_msg.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def audit_line(feed: DataFrame) -> DataFrame:
    """``topic--partition--offset--value`` per message, 'null' for a null value."""
    line = F.concat_ws(
        "--",
        F.col("topic"),
        F.col("partition").cast("string"),
        F.col("offset").cast("string"),
        F.coalesce(value_text(), F.lit("null")),
    )
    return feed.select("partition", "offset", line.alias("line"))


def containing(feed: DataFrame, needle: str = "error") -> DataFrame:
    """Messages whose value text contains ``needle`` (case-sensitive)."""
    text = value_text()
    return feed.where(text.contains(needle)).select("partition", "offset", text.alias("value"))


def distinct_containing(feed: DataFrame, needle: str = "error") -> DataFrame:
    """:func:`containing` over distinct messages of an archived (repeating) feed."""
    kept = distinct_messages(feed.where(value_text().contains(needle)), ["value"])
    return containing(kept, needle)


def first_per_value(feed: DataFrame) -> DataFrame:
    """One row per distinct non-empty value: its earliest message and resend count.

    Earliest is the smallest (timestamp, partition, offset). A first aggregate per
    message key removes exact repeats; the second keeps O(1) state per value.
    """
    msgs = feed.where(F.col("value").isNotNull() & (F.length("value") > 0)).groupBy(*ENVELOPE_KEY, "value").agg(
        F.min("timestamp").alias("timestamp")
    )
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("__f")
    return msgs.groupBy("value").agg(first, F.count(F.lit(1)).alias("__n")).select(
        F.col("__f.partition").alias("partition"),
        F.col("__f.offset").alias("offset"),
        F.col("__f.timestamp").alias("timestamp"),
        (F.col("__n") - 1).alias("resends"),
    )


def ordered_first(feed: DataFrame, n: int = 2) -> DataFrame:
    """The first n distinct messages by (partition, offset).

    Repeats collapse per task before the exchange; the order is a top-k per task.
    """
    distinct = feed.groupBy("partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return distinct.orderBy("partition", "offset").limit(n)


def envelope_rows(feed: DataFrame) -> DataFrame:
    """Distinct messages as raw envelope rows, key and value as bytes."""
    return distinct_messages(feed, ["timestamp", "key", "value"])
