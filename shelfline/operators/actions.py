"""User-action events: parse the JSON payload, then keyed analytics over events.

Payload: ``{"uuid", "header": {produceTime, sendTime, systemName, serverIp,
clientIp, userId, userType}, "body": {eventType, eventName, num, resourceName}}``.
Times are epoch milliseconds; every other field is kept as text exactly as sent
(a bare JSON number as its decimal text). A value that is null, empty, not UTF-8,
malformed or not a JSON object is corrupt.

Events are the non-corrupt messages, each distinct (topic, partition, offset)
counted once. ``num`` counts as an amount when it is an optional '-' and 1 to
18 ASCII digits, so it always fits a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.jsonvalue import parse_json_object
from shelfline.operators.keyed import sum_count, sum_count_by_key
from shelfline.operators.messages import distinct_messages

# Leaves are read as text: a type mismatch in one field must not void the record,
# and a number read as text keeps its digits. Times are cast afterwards.
ACTION_SCHEMA = (
    "uuid STRING, "
    "header STRUCT<produceTime: STRING, sendTime: STRING, systemName: STRING, serverIp: STRING, "
    "clientIp: STRING, userId: STRING, userType: STRING>, "
    "body STRUCT<eventType: STRING, eventName: STRING, num: STRING, resourceName: STRING>"
)
EVENT_COLUMNS = [
    "uuid",
    "produce_time",
    "send_time",
    "system_name",
    "server_ip",
    "client_ip",
    "user_id",
    "user_type",
    "event_type",
    "event_name",
    "num",
    "resource_name",
]
AMOUNT_PATTERN = "^-?[0-9]{1,18}\\z"


def parse_actions(feed: DataFrame) -> DataFrame:
    """Envelope rows to flat event rows: partition, offset, timestamp, the twelve
    payload fields and ``corrupt`` (all payload fields null when corrupt)."""
    parsed, corrupt = parse_json_object(F.col("value"), ACTION_SCHEMA)
    staged = feed.select("topic", "partition", "offset", "timestamp", parsed.alias("__j"), corrupt.alias("corrupt"))
    ok = ~F.col("corrupt")

    def field(path: str) -> Column:
        return F.when(ok, F.col("__j." + path))

    return staged.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        field("uuid").alias("uuid"),
        field("header.produceTime").try_cast("bigint").alias("produce_time"),
        field("header.sendTime").try_cast("bigint").alias("send_time"),
        field("header.systemName").alias("system_name"),
        field("header.serverIp").alias("server_ip"),
        field("header.clientIp").alias("client_ip"),
        field("header.userId").alias("user_id"),
        field("header.userType").alias("user_type"),
        field("body.eventType").alias("event_type"),
        field("body.eventName").alias("event_name"),
        field("body.num").alias("num"),
        field("body.resourceName").alias("resource_name"),
        "corrupt",
    )


def events(feed: DataFrame) -> DataFrame:
    """Non-corrupt event rows, exact repeats of a message still in.

    Each analytic below removes repeats itself with :func:`unique`, over only the
    columns it needs: the payload is parsed before that shuffle, so only those
    parsed columns cross the network. Results that only ask whether something
    happened skip de-duplication altogether.
    """
    return parse_actions(feed).where(~F.col("corrupt"))


def unique(ev: DataFrame, *columns: str) -> DataFrame:
    """One row per message with the envelope key and ``columns``."""
    return distinct_messages(ev, list(columns))


def amount(c: str = "num") -> Column:
    """The amount as a 64-bit integer, or null when the text is not an amount."""
    return F.when(F.regexp_like(F.col(c), F.lit(AMOUNT_PATTERN)), F.col(c).cast("bigint"))


def num_global(ev: DataFrame) -> DataFrame:
    """One row: 64-bit sum and count of amounts; (0, 0) when there are none."""
    return sum_count(unique(ev, "num").select(amount().alias("__a")), "__a", "total", "events")


def num_sum_count_by_user(ev: DataFrame) -> DataFrame:
    """(sum, count) of amounts per user_id; partial sums combine map-side."""
    amounts = unique(ev, "user_id", "num").select("user_id", amount().alias("__a"))
    return sum_count_by_key(amounts, "user_id", "__a", "num_sum", "num_count")


def num_value_counts(ev: DataFrame) -> DataFrame:
    """Events per amount text."""
    return unique(ev, "num").groupBy("num").agg(F.count(F.lit(1)).alias("events"))


def num_above(ev: DataFrame, bound: int = 1) -> DataFrame:
    """Events whose amount exceeds ``bound``: partition, offset, user_id, amount."""
    kept = ev.where(amount() > F.lit(bound))
    return unique(kept, "user_id", "num").select("partition", "offset", "user_id", amount().alias("num"))


def user_type_event_counts(ev: DataFrame) -> DataFrame:
    """Events per (user_type, event_name)."""
    return unique(ev, "user_type", "event_name").groupBy("user_type", "event_name").agg(F.count(F.lit(1)).alias("events"))


def event_day(c: str = "produce_time") -> Column:
    """UTC calendar day of an epoch-millisecond column, independent of the session time zone."""
    days = F.floor(F.col(c) / F.lit(86_400_000)).try_cast("int")
    return F.date_from_unix_date(days)


def daily_active_users(ev: DataFrame) -> DataFrame:
    """Per UTC day of produce time: distinct non-null users and events."""
    return (
        unique(ev.where(F.col("produce_time").isNotNull()), "produce_time", "user_id")
        .groupBy(event_day().alias("day"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def daily_active_users_approx(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per day by HyperLogLog++ (relative standard deviation ``rsd``)."""
    return (
        unique(ev.where(F.col("produce_time").isNotNull()), "produce_time", "user_id")
        .groupBy(event_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
    )


def first_per_uuid(ev: DataFrame) -> DataFrame:
    """One row per event uuid: its earliest message (timestamp, partition, offset) and copies."""
    first = F.min(F.struct("timestamp", "partition", "offset", "user_id", "event_name", "produce_time")).alias("__f")
    cols = ["uuid", "timestamp", "user_id", "event_name", "produce_time"]
    return (
        unique(ev.where(F.col("uuid").isNotNull()), *cols)
        .groupBy("uuid")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            "uuid",
            F.col("__f.partition").alias("partition"),
            F.col("__f.offset").alias("offset"),
            F.col("__f.user_id").alias("user_id"),
            F.col("__f.event_name").alias("event_name"),
            F.col("__f.produce_time").alias("produce_time"),
            "copies",
        )
    )


# Producer clocks that send seconds instead of milliseconds give times below this.
MILLIS_FLOOR = 100_000_000_000
LATE_AFTER_MS = 3_600_000


def send_lag(ev: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per partition and UTC day of broker time: events, how many reached the broker
    more than ``late_after_ms`` after they were produced, how many carry a
    seconds-based produce time, and the largest lag in milliseconds.

    This sizes event-time watermarks: a watermark shorter than the lag of the late
    share drops those events.
    """
    # Broker time truncated to whole milliseconds, like the producer's clock.
    lag = F.unix_millis("timestamp") - F.col("produce_time")
    millis = F.col("produce_time") >= F.lit(MILLIS_FLOOR)
    return (
        unique(ev, "timestamp", "produce_time")
        .groupBy("partition", F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(millis & (lag > F.lit(late_after_ms))).alias("late"),
            F.count_if(F.col("produce_time") < F.lit(MILLIS_FLOOR)).alias("seconds_clock"),
            F.max(F.when(millis, lag)).alias("max_lag_ms"),
        )
    )


def sessions(ev: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Per user: runs of events no more than ``gap_ms`` apart, with their time range and number.

    Events of one user inside one stretch of ``gap_ms`` always share a session, so they
    are summed up per stretch first; only these sums are put in order per user, and a
    user who sends a large share of all events costs a few rows per hour.
    """
    timed = unique(ev, "user_id", "produce_time").where("user_id IS NOT NULL AND produce_time IS NOT NULL")
    stretches = timed.groupBy("user_id", F.floor(F.col("produce_time") / gap_ms).alias("stretch")).agg(
        F.min("produce_time").alias("first"), F.max("produce_time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("user_id", "session")
        .agg(F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("n").alias("events"))
        .select("user_id", "start_time", "end_time", (F.col("end_time") - F.col("start_time")).alias("length_ms"), "events")
    )


# Field paths of a republished event: (object, field, JSON path), times as numbers.
PAYLOAD_FIELDS = {
    "header": ["produceTime", "sendTime", "systemName", "serverIp", "clientIp", "userId", "userType"],
    "body": ["eventType", "eventName", "num", "resourceName"],
}
TIME_FIELDS = {"produceTime", "sendTime"}


def republished(msgs: DataFrame) -> DataFrame:
    """Non-corrupt messages as keyless JSON with the same uuid, header and body values.

    Values keep their JSON types through ``VARIANT`` (a bare number stays a
    number), times are epoch-millisecond numbers, and fields that are missing or
    JSON null are left out.
    """
    # Validity needs no fields: the parser still reads the whole text.
    _, corrupt = parse_json_object(F.col("value"), "uuid STRING")
    v = F.try_parse_json(F.col("value").cast("string"))

    def get(path: str, typ: str = "variant") -> Column:
        x = F.try_variant_get(v, path, typ)
        return F.when(~F.is_variant_null(x), x) if typ == "variant" else x

    payload = F.struct(
        get("$.uuid").alias("uuid"),
        *[
            F.struct(
                *[get(f"$.{obj}.{f}", "bigint" if f in TIME_FIELDS else "variant").alias(f) for f in fields]
            ).alias(obj)
            for obj, fields in PAYLOAD_FIELDS.items()
        ],
    )
    return msgs.where(~corrupt).select(F.lit(None).cast("binary").alias("key"), F.to_json(payload).alias("value"))
