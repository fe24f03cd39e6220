"""Jobs over the listing topic (``book_feed``) and across all raw tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import java_trim
from shelfline.operators import listings as L
from shelfline.operators import messages as M
from shelfline.operators.listing_messages import (
    MESSAGE_FIELDS,
    assess_messages,
    clean_messages,
    message_reject_counts,
    parse_listing_messages,
)
from shelfline.operators.parsed import keep
from shelfline.plans.listings import clean_listings
from shelfline.plans.sqlbits import jsplit, jtrim, only
from shelfline.plans.text import export_listings
from shelfline.sources.tables import read_table
from shelfline.workspace import run_folder

RAW_TABLES = ["book_listings", "book_feed", "action_feed", "site_users", "listing_lines", "number_files", "home_listings"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_feed")


def listing_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct listing message as its six fields, with a corrupt flag."""
    msgs = M.distinct_messages(parse_listing_messages(_feed(spark, data_dir)), [*MESSAGE_FIELDS, "corrupt"])
    return msgs.select("partition", "offset", *MESSAGE_FIELDS, "corrupt")


def listing_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct non-empty message value: its earliest message and resends."""
    return M.first_per_value(_feed(spark, data_dir))


def _distinct_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_messages(_feed(spark, data_dir), ["timestamp", "value"])


def listing_messages_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch cleaning of the listing topic; the streaming job must equal it."""
    return clean_messages(assess_messages(_distinct_feed(spark, data_dir)))


def listing_messages_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per reject reason ('bad_json' and 'valid' included)."""
    return message_reject_counts(assess_messages(_distinct_feed(spark, data_dir)))


def table_row_counts(spark: SparkSession, data_dir: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Stored rows of every raw table, exact repeats included."""
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def union_report(first: DataFrame, second: DataFrame, listing_path: str) -> tuple[DataFrame, int, list[Row]]:
    """Concatenate two envelope frames keeping duplicates, and reuse the one result
    for a count, the first two rows by (topic, partition, offset) and a full listing.

    The union is persisted (memory, spilling to disk) while the three results are
    taken, the listing is written to ``listing_path``, then the cache is released.
    """
    cols = ["topic", "partition", "offset", "timestamp"]
    union = first.select(*cols).unionByName(second.select(*cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = union.count()
        head = union.orderBy("topic", "partition", "offset").limit(2).collect()
        union.write.parquet(listing_path)
    finally:
        union.unpersist()
    return union.sparkSession.read.parquet(listing_path), n, head


def feed_union_all(spark: SparkSession, data_dir: str, listing_path: str | None = None) -> DataFrame:
    """Both topics' envelopes concatenated, repeats kept, reused for count, head and listing."""
    listing_path = listing_path or run_folder(spark, "feed-union")
    listing, _, _ = union_report(_feed(spark, data_dir), read_table(spark, data_dir, "action_feed"), listing_path)
    return listing


def book_catalog(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One catalogue of books from crawled pages, the listing topic and exported files, written as a table.

    A book is a title and a name, stripped of white space; null titles are equal. Each source's rows
    are counted, and categories and years are collected over all of them. Sets and counts are built per
    task first, so a book that fills most of a source is one row per task when it is exchanged.
    """
    sources = {
        "crawls": clean_listings(spark, data_dir),
        "messages": listing_messages_clean(spark, data_dir),
        "lines": keep(export_listings(spark, data_dir), F.col("reject_reason").isNull()).select(
            *[F.col("clean_" + a).alias(a) for a in L.CLEAN_ATTRIBUTES]
        ),
    }
    rows = [
        df.select(java_trim(F.col("title")).alias("title"), java_trim(F.col("name")).alias("name"), "type", "year", F.lit(source).alias("source"))
        for source, df in sources.items()
    ]
    books = rows[0].union(rows[1]).union(rows[2]).groupBy("title", "name").agg(
        F.sort_array(F.collect_set("type")).alias("types"),
        F.sort_array(F.collect_set("year")).alias("years"),
        *[F.count_if(F.col("source") == source).alias(source) for source in sources],
    )
    out_path = out_path or run_folder(spark, "book-catalog")
    books.write.parquet(out_path)
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- reference SQL

DISTINCT_BOOK_MESSAGES_SQL = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM book_feed'

PARSED_LISTING_MESSAGES_SQL = f"""
WITH t AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM ({DISTINCT_BOOK_MESSAGES_SQL})
), j AS (
  SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS ok FROM t
), k AS (
  SELECT "partition", "offset", "timestamp", ok, CASE WHEN ok THEN txt END AS js FROM j
)
SELECT "partition", "offset", js->>'$.type' AS type, js->>'$.info' AS info, js->>'$.title' AS title,
  js->>'$.star' AS star, js->>'$.people' AS people, js->>'$.ebook' AS ebook, NOT ok AS corrupt
FROM k
"""

LISTING_FEED_DEDUP_SQL = f"""
SELECT "partition", "offset", "timestamp", resends FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
    (count(*) OVER (PARTITION BY value) - 1)::BIGINT AS resends
  FROM ({DISTINCT_BOOK_MESSAGES_SQL}) WHERE value IS NOT NULL AND octet_length(value) > 0
) WHERE rn = 1
"""

_IP = jsplit("info", "/")
_TP = jsplit("type", ": ")
_PP = jsplit("people", "(")

ASSESSED_MESSAGES_SQL = f"""
WITH p AS (
  SELECT *, {_IP} AS ip, {_TP} AS tp, {_PP} AS pp FROM ({PARSED_LISTING_MESSAGES_SQL})
), q AS (
  SELECT *, {jtrim("ip[-2]")} AS d, pp[2] AS p1 FROM p
)
SELECT "partition", "offset", star, title, ebook,
  CASE WHEN corrupt THEN 'bad_json'
       WHEN info IS NULL THEN 'null_info'
       WHEN len(ip) < 3 THEN 'short_info'
       WHEN {only("d", "-")} THEN 'bad_date'
       WHEN type IS NULL OR len(tp) < 2 THEN 'bad_type'
       WHEN people IS NULL OR len(pp) < 2 OR {only("p1", "人")} THEN 'bad_people'
  END AS reject_reason,
  ip[1] AS name, d AS date, split_part(d, '-', 1) AS year, {jtrim("ip[-1]")} AS price,
  {jtrim("tp[2]")} AS c_type, {jtrim("split_part(p1, '人', 1)")} AS c_people
FROM q
"""

LISTING_STREAM_CLEAN_SQL = f"""
SELECT "partition", "offset", name, date, year, price, c_type AS type, c_people AS people, ebook, star, title
FROM ({ASSESSED_MESSAGES_SQL}) WHERE reject_reason IS NULL
"""

LISTING_STREAM_REJECT_COUNTS_SQL = f"""
SELECT coalesce(reject_reason, 'valid') AS reject_reason, count(*)::BIGINT AS messages
FROM ({ASSESSED_MESSAGES_SQL}) GROUP BY 1
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in RAW_TABLES
)

FEED_UNION_ALL_SQL = """
SELECT topic, "partition", "offset", "timestamp" FROM book_feed
UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM action_feed
"""


LISTING_STREAM_TO_TOPIC_SQL = f"""
SELECT NULL::BLOB AS key, json_merge_patch('{{}}', json_object(
  'name', name, 'date', date, 'year', year, 'price', price, 'type', type,
  'people', people, 'ebook', ebook, 'star', star, 'title', title))::VARCHAR AS value
FROM ({LISTING_STREAM_CLEAN_SQL})
"""

USERS_APPENDED_TWICE_SQL = "SELECT username, pwd FROM site_users UNION ALL SELECT username, pwd FROM site_users"
