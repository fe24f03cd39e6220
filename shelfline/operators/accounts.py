"""Accounts (``site_users``) against action events, matched on user name.

Names match exactly: case and spaces matter and null never matches. The action
feed is heavily skewed (one monitoring account sends about a tenth of all
messages), so events are aggregated per name *before* any join wherever the
result allows it, and the pair join relies on adaptive execution to split the
hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.actions import event_day, unique
from shelfline.operators.joins import hot_keys, salted_join

# Events of one name are sorted in chunks of this many offsets per partition, so
# sorting a hot name's events is spread over many tasks before the final concat.
OFFSET_CHUNK = 1 << 20


def retention(users: DataFrame, ev: DataFrame) -> DataFrame:
    """Per month in which accounts were created and month since: accounts, and how many of them were active.

    An account is active in a month (UTC) with an event under its name. Events are reduced to one row
    per name and month before they meet the accounts, so repeats and busy names cost nothing there.
    """
    month = F.trunc(event_day(), "month")
    active = ev.where("user_id IS NOT NULL AND produce_time IS NOT NULL").select("user_id", month.alias("month")).distinct()
    created = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    cohorts = users.select("username", F.trunc(created, "month").alias("cohort_month"))
    after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    seen = cohorts.join(active, F.col("username") == F.col("user_id")).where(F.col("month") >= F.col("cohort_month"))
    grid = seen.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts"))
    return grid.join(sizes, "cohort_month").select("cohort_month", "months_after", "accounts", "active")


def user_action_pairs(users: DataFrame, ev: DataFrame, hot_names: list | None = None, salts: int = 32) -> DataFrame:
    """Inner join accounts to events on username = user_id: every matching pair.

    ``hot_names`` (see :func:`hot_action_names`) are spread over ``salts`` tasks
    by :func:`shelfline.operators.joins.salted_join`; adaptive execution still
    splits any skew that remains.
    """
    u = users.select("user_id", "username", "user_type")
    e = unique(ev.where(F.col("user_id").isNotNull()), "user_id", "event_name").select(
        F.col("user_id").alias("__name"), "topic", "partition", "offset", "event_name"
    )
    joined = salted_join(e, u, "__name", "username", hot_names or [], ["topic", "partition", "offset"], salts)
    return joined.select("user_id", "username", "user_type", "partition", "offset", "event_name")


def hot_action_names(feed: DataFrame, fraction: float = 0.01, min_share: float = 0.01, seed: int = 17) -> list:
    """User names sending at least ``min_share`` of the actions, estimated from a
    ``fraction`` sample of the raw topic (the sample is taken before parsing, so
    finding them costs a small share of one parse)."""
    from shelfline.operators.actions import events

    sample = events(feed.sample(fraction=fraction, seed=seed)).select("user_id")
    return hot_keys(sample, "user_id", min_share)


def user_action_cogroup(users: DataFrame, ev: DataFrame) -> DataFrame:
    """One row per name on either side: sorted account ids and sorted (partition, offset).

    Events are first gathered per (name, topic, partition, offset chunk) into a
    sorted set: the set drops exact repeats of a message, holds at most one
    chunk of offsets, and spreads a hot name's sorting over many tasks. Chunks
    and accounts are then tagged, unioned and grouped once by name; the chunks
    are disjoint offset ranges, so concatenating them in order keeps the list
    sorted. A side with no values yields an empty list; events with a null
    user_id form the row of the null name.
    """
    chunk = F.floor(F.col("offset") / F.lit(OFFSET_CHUNK))
    ev_chunks = (
        ev.select(F.col("user_id").alias("username"), "topic", "partition", "offset", chunk.alias("__c"))
        .groupBy("username", "topic", "partition", "__c")
        .agg(F.sort_array(F.collect_set(F.struct("partition", "offset"))).alias("__evs"))
        .select(
            "username",
            F.lit(None).cast("bigint").alias("__acc"),
            F.struct("partition", "__c", "topic", "__evs").alias("__chunk"),
        )
    )
    chunk_type = "struct<partition:int,__c:bigint,topic:string,__evs:array<struct<partition:int,offset:bigint>>>"
    acc = users.select("username", F.col("user_id").alias("__acc"), F.lit(None).cast(chunk_type).alias("__chunk"))
    grouped = acc.unionByName(ev_chunks).groupBy("username").agg(
        F.sort_array(F.collect_list("__acc")).alias("accounts"),
        F.sort_array(F.collect_list("__chunk")).alias("__chunks"),
    )
    events = F.flatten(F.transform(F.col("__chunks"), lambda c: c["__evs"]))
    empty = F.array().cast("array<struct<partition:int,offset:bigint>>")
    return grouped.select("username", "accounts", F.coalesce(events, empty).alias("events"))


def inactive_users(users: DataFrame, ev: DataFrame) -> DataFrame:
    """Accounts whose name matches no event's user_id.

    Repeats do not matter here, so events are not de-duplicated: they shrink to
    their distinct names (a partial aggregate), and the anti join compares
    accounts with a set that grows with users, not events.
    """
    names = ev.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("__name")).agg(F.count(F.lit(1)).alias("__n"))
    u = users.select("user_id", "username", "created_at")
    return u.join(names, u["username"] == names["__name"], "left_anti")


def orphan_actions(users: DataFrame, ev: DataFrame) -> DataFrame:
    """Events whose user_id matches no account name, counted per user_id.

    Aggregating per user_id before the anti join sends one row per name, not per
    event, through the join; the hot monitoring name costs nothing extra.
    """
    per_name = (
        unique(ev.where(F.col("user_id").isNotNull()), "user_id", "timestamp")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("first_time"))
    )
    names = users.select(F.col("username").alias("__name")).distinct()
    return per_name.join(names, per_name["user_id"] == names["__name"], "left_anti")
