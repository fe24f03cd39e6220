"""Listing jobs: validation, cleaning, quarantine, current table and reports.

Jobs over the raw crawl table read ``book_listings`` from a data folder; jobs
over exported files take the file path. All cleaning goes through
:mod:`shelfline.operators.listings`, so every job applies the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.records import comma_terminated, json_record
from shelfline.functions.text import ascii_digits, decimal_numeral
from shelfline.operators import listings as L
from shelfline.operators.merge import latest_per_key
from shelfline.plans.sqlbits import digits, jsplit, jtrim, only
from shelfline.sinks.files import write_json_lines, write_text_lines
from shelfline.sinks.buckets import read_buckets, upsert_buckets
from shelfline.sources.files import LISTING_CSV_FIELDS, read_header_csv, read_headerless_csv, read_json_lines
from shelfline.sources.tables import read_table
from shelfline.workspace import run_folder

KEYS = ["listing_id", "crawled_at"]
# Tie-break order of the current table after the crawl time.
CURRENT_ORDER = ["crawled_at", "name", "date", "year", "price", "type", "people", "star", "title"]


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_listings")


# ---------------------------------------------------------------- validation


def csv_validity(spark: SparkSession, csv_path: str) -> DataFrame:
    """How many listings in a headerless CSV export are valid, out of how many.

    One scan of the file; both counts come from one aggregate, so only one row
    reaches Spark's driver.
    """
    return L.validity_counts(L.assess(read_headerless_csv(spark, csv_path)))


def reject_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reason each crawl cannot be cleaned, or null."""
    return L.reject_reasons(_listings(spark, data_dir), KEYS)


def info_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, date and price of crawls whose info has at least three parts."""
    return L.info_split(_listings(spark, data_dir), KEYS)


def year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and year text of crawls with a usable date."""
    return L.year_of(_listings(spark, data_dir), KEYS)


def category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of crawls whose type has a part after ': '."""
    return L.category_of(_listings(spark, data_dir), KEYS)


def rater_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rater-count text of crawls whose people field has one."""
    return L.rater_count_of(_listings(spark, data_dir), KEYS)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls per reject reason, 'valid' for clean ones."""
    return L.reject_summary(L.assess(_listings(spark, data_dir)))


# ---------------------------------------------------------------- cleaning


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the crawl table: keys plus the nine attributes."""
    return L.clean(_listings(spark, data_dir), KEYS)


def clean_csv_to_tables(spark: SparkSession, csv_path: str, out_path: str, schema: str) -> tuple[str, str]:
    """Clean a headerless CSV export into a cleaned table and a quarantine table.

    The input is scanned once: every row is assessed and written to one dataset
    partitioned by outcome, so ``{out}/outcome=clean`` holds the valid rows with
    the nine attributes and ``{out}/outcome=quarantine`` the rejected raw rows
    with their reason. Every input row lands in exactly one of the two.
    """
    keys = [c for c in ("listing_id", "crawled_at") if c in [f.split()[0] for f in schema.split(",")]]
    assessed = L.assess(read_headerless_csv(spark, csv_path, schema))
    is_clean = F.col("reject_reason").isNull()
    out = assessed.select(
        *keys,
        *[F.when(is_clean, F.col("clean_" + a)).alias(a) for a in L.CLEAN_ATTRIBUTES],
        *[F.when(~is_clean, F.col(c)).alias("raw_" + c) for c in LISTING_CSV_FIELDS],
        "reject_reason",
        F.when(is_clean, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    out.write.partitionBy("outcome").parquet(out_path)
    return f"{out_path}/outcome=clean", f"{out_path}/outcome=quarantine"


def read_cleaned(spark: SparkSession, clean_path: str, keys: list[str]) -> DataFrame:
    """The cleaned table written by :func:`clean_csv_to_tables`."""
    return spark.read.parquet(clean_path).select(*keys, *L.CLEAN_ATTRIBUTES)


def read_quarantine(spark: SparkSession, quarantine_path: str, keys: list[str]) -> DataFrame:
    """The quarantine table written by :func:`clean_csv_to_tables`."""
    df = spark.read.parquet(quarantine_path)
    return df.select(*keys, *[F.col("raw_" + c).alias(c) for c in LISTING_CSV_FIELDS], "reject_reason")


def clean_batch(spark: SparkSession, csv_path: str, out_path: str, schema: str) -> DataFrame:
    """Clean a CSV export into cleaned and quarantine tables; return the cleaned rows."""
    clean_path, _ = clean_csv_to_tables(spark, csv_path, out_path, schema)
    return read_cleaned(spark, clean_path, KEYS)


def record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire form of each clean listing: a JSON object of the nine attributes."""
    return clean_listings(spark, data_dir).select("listing_id", json_record(L.CLEAN_ATTRIBUTES).alias("record"))


def text_rows_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each clean listing as one comma-terminated line; return the lines read back."""
    out_path = out_path or run_folder(spark, "text-rows")
    lines = clean_listings(spark, data_dir).select(comma_terminated(L.CLEAN_ATTRIBUTES).alias("line"))
    write_text_lines(lines, "line", out_path)
    return spark.read.text(out_path).withColumnRenamed("value", "line")


def json_names_sql(spark: SparkSession, data_dir: str, out_path: str | None = None, view: str = "clean_listings") -> DataFrame:
    """Stage clean listings as JSON lines, read them back inferring the schema, and
    select the names in SQL through a temporary view."""
    out_path = out_path or run_folder(spark, "clean-json")
    write_json_lines(clean_listings(spark, data_dir).select(*L.CLEAN_ATTRIBUTES), out_path)
    read_json_lines(spark, out_path).createOrReplaceTempView(view)
    return spark.sql(f"SELECT name FROM {view}")


def header_csv_read(spark: SparkSession, csv_path: str) -> DataFrame:
    """A listing CSV that names its columns in a header row, every column as text."""
    return read_header_csv(spark, csv_path)


# ---------------------------------------------------------------- current table and reports


def current_listings(clean: DataFrame) -> DataFrame:
    """One row per listing: its latest valid crawl (ties broken by the attributes)."""
    return latest_per_key(clean, "listing_id", CURRENT_ORDER)


#: Parts of the current table; a batch of crawls rewrites only those it touches.
BUCKETS = 8


def crawl_batches(clean: DataFrame) -> list[DataFrame]:
    """The crawls as two batches, before and from the middle of their time range."""
    t = F.unix_micros("crawled_at")
    lo, hi = clean.agg(F.min(t), F.max(t)).collect()[0]
    if lo is None:
        return [clean]
    mid = F.lit(lo + (hi - lo) // 2)
    return [clean.where(t < mid), clean.where(t >= mid)]


def upsert_current(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keep a current listings table: upsert the clean crawls batch by batch, keyed by
    listing_id, and return the final version (equal to one merge of all crawls)."""
    table = table or run_folder(spark, "current-listings")
    for batch in crawl_batches(clean_listings(spark, data_dir)):
        upsert_buckets(spark, table, batch, "listing_id", lambda rows: latest_per_key(rows, "listing_id", CURRENT_ORDER), BUCKETS)
    return read_buckets(spark, table)


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings crawled more than once: crawls, time range, and whether star or people changed.

    ``changed`` compares the smallest and largest (star, people) pair per listing
    (null equal to null), which needs O(1) state per key instead of a set of values.
    """
    pair = F.struct("star", "people")
    return (
        clean_listings(spark, data_dir)
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("crawls"),
            F.min("crawled_at").alias("first_crawl"),
            F.max("crawled_at").alias("last_crawl"),
            F.min(pair).alias("__lo"),
            F.max(pair).alias("__hi"),
        )
        .where(F.col("crawls") >= 2)
        .select("listing_id", "crawls", "first_crawl", "last_crawl", (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("changed"))
    )


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year text: clean rows and distinct listings."""
    return (
        clean_listings(spark, data_dir)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("listings"))
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_listings(clean_listings(spark, data_dir))


def _rater_number() -> Column:
    """The rater text as a number. One beyond 64 bits is no count of people and reads as missing."""
    return F.when(ascii_digits("people"), F.col("people").try_cast("bigint"))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category over current listings: count, rated count, mean star, total raters."""
    cur = _current(spark, data_dir)
    rated = decimal_numeral("star")
    raters = _rater_number()
    return cur.groupBy("type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(rated).alias("rated"),
        F.avg(F.when(rated, F.col("star").cast("double"))).alias("avg_star"),
        F.coalesce(F.sum(raters), F.lit(0)).cast("bigint").alias("raters"),
    )


def top_rated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n current listings with the most raters; ties by listing id.

    ``orderBy().limit()`` plans as a top-k per task (TakeOrderedAndProject), so no
    full sort happens; the rank is numbered over those n rows only.
    """
    cur = _current(spark, data_dir).where(_rater_number().isNotNull())
    top = cur.select("listing_id", "title", _rater_number().alias("raters")).orderBy(
        F.col("raters").desc(), F.col("listing_id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("raters").desc(), F.col("listing_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "listing_id", "title", "raters")


def rater_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 of rater counts per category (rank error <= n / accuracy)."""
    x = _rater_number()
    cur = _current(spark, data_dir).where(x.isNotNull())
    q = F.percentile_approx(x, [0.5, 0.9], accuracy)
    return cur.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "type", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def price_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency and amount of every clean listing's price text."""
    return L.price_amount(clean_listings(spark, data_dir), KEYS)


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and currency, over current listings with a parsed price:
    listings, mean, smallest and largest amount."""
    priced = L.price_amount(_current(spark, data_dir), ["type"]).where(F.col("amount").isNotNull())
    return priced.groupBy("type", "currency").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("amount").cast("double").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


# ---------------------------------------------------------------- reference SQL

_IP = jsplit("info", "/")
_TP = jsplit("type", ": ")
_PP = jsplit("people", "(")

ASSESSED_LISTINGS_SQL = f"""
WITH p AS (
  SELECT *, {_IP} AS ip, {_TP} AS tp, {_PP} AS pp FROM book_listings
), q AS (
  SELECT *, {jtrim("ip[-2]")} AS d, pp[2] AS p1 FROM p
)
SELECT listing_id, crawled_at, type AS raw_type, info, title, star, people,
  CASE WHEN info IS NULL THEN 'null_info'
       WHEN len(ip) < 3 THEN 'short_info'
       WHEN {only("d", "-")} THEN 'bad_date'
       WHEN type IS NULL OR len(tp) < 2 THEN 'bad_type'
       WHEN people IS NULL OR len(pp) < 2 OR {only("p1", "人")} THEN 'bad_people'
  END AS reject_reason,
  ip[1] AS c_name, d AS c_date, split_part(d, '-', 1) AS c_year, {jtrim("ip[-1]")} AS c_price,
  {jtrim("tp[2]")} AS c_type, {jtrim("split_part(p1, '人', 1)")} AS c_people
FROM q
"""

CLEAN_LISTINGS_SQL = f"""
SELECT listing_id, crawled_at, c_name AS name, c_date AS date, c_year AS year, c_price AS price,
  c_type AS type, c_people AS people, 'no' AS ebook, star, title
FROM ({ASSESSED_LISTINGS_SQL}) WHERE reject_reason IS NULL
"""

REJECT_REASON_SQL = f"SELECT listing_id, crawled_at, reject_reason FROM ({ASSESSED_LISTINGS_SQL})"

VALIDITY_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS valid_count, count(*)::BIGINT AS total_count
FROM ({ASSESSED_LISTINGS_SQL})
"""

REJECT_SUMMARY_SQL = f"""
SELECT coalesce(reject_reason, 'valid') AS reject_reason, count(*)::BIGINT AS row_count
FROM ({ASSESSED_LISTINGS_SQL}) GROUP BY 1
"""

INFO_SPLIT_SQL = f"""
SELECT listing_id, crawled_at, ip[1] AS name, {jtrim("ip[-2]")} AS date, {jtrim("ip[-1]")} AS price
FROM (SELECT *, {_IP} AS ip FROM book_listings) WHERE len(ip) >= 3
"""

YEAR_SQL = f"""
SELECT listing_id, crawled_at, date, split_part(date, '-', 1) AS year
FROM ({INFO_SPLIT_SQL}) WHERE NOT {only("date", "-")}
"""

CATEGORY_SQL = f"""
SELECT listing_id, crawled_at, {jtrim("tp[2]")} AS category
FROM (SELECT *, {_TP} AS tp FROM book_listings) WHERE len(tp) >= 2
"""

RATER_COUNT_SQL = f"""
SELECT listing_id, crawled_at, {jtrim("split_part(p1, '人', 1)")} AS raters
FROM (SELECT *, ({_PP})[2] AS p1 FROM book_listings)
WHERE p1 IS NOT NULL AND NOT {only("p1", "人")}
"""

RECORD_JSON_SQL = f"""
SELECT listing_id, json_merge_patch('{{}}', json_object(
  'name', name, 'date', date, 'year', year, 'price', price, 'type', type,
  'people', people, 'ebook', ebook, 'star', star, 'title', title))::VARCHAR AS record
FROM ({CLEAN_LISTINGS_SQL})
"""

TEXT_ROWS_EXPORT_SQL = f"""
SELECT coalesce(name, '') || ',' || coalesce(date, '') || ',' || coalesce(year, '') || ',' ||
  coalesce(price, '') || ',' || coalesce(type, '') || ',' || coalesce(people, '') || ',' ||
  coalesce(ebook, '') || ',' || coalesce(star, '') || ',' || coalesce(title, '') || ',' AS line
FROM ({CLEAN_LISTINGS_SQL})
"""

JSON_NAMES_SQL = f"SELECT name FROM ({CLEAN_LISTINGS_SQL})"

CURRENT_LISTINGS_SQL = f"""
SELECT listing_id, crawled_at, name, date, year, price, type, people, ebook, star, title
FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY crawled_at DESC,
    name DESC NULLS LAST, date DESC NULLS LAST, year DESC NULLS LAST, price DESC NULLS LAST,
    type DESC NULLS LAST, people DESC NULLS LAST, star DESC NULLS LAST, title DESC NULLS LAST) AS rn
  FROM ({CLEAN_LISTINGS_SQL})
) WHERE rn = 1
"""

CRAWL_CHANGES_SQL = f"""
SELECT listing_id, count(*)::BIGINT AS crawls, min(crawled_at) AS first_crawl, max(crawled_at) AS last_crawl,
  count(DISTINCT (coalesce(star, chr(0)) || chr(1) || coalesce(people, chr(0)) || chr(1) ||
                  (star IS NULL)::VARCHAR || (people IS NULL)::VARCHAR)) > 1 AS changed
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY listing_id HAVING count(*) >= 2
"""

YEAR_COUNTS_SQL = f"""
SELECT year, count(*)::BIGINT AS rows, count(DISTINCT listing_id)::BIGINT AS listings
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY year
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
SELECT type, count(*)::BIGINT AS listings,
  count(*) FILTER (WHERE regexp_full_match(star, '[0-9]+(\\.[0-9]+)?'))::BIGINT AS rated,
  avg(CASE WHEN regexp_full_match(star, '[0-9]+(\\.[0-9]+)?') THEN star::DOUBLE END) AS avg_star,
  coalesce(sum(CASE WHEN {digits("people")} THEN people::BIGINT END), 0)::BIGINT AS raters
FROM ({CURRENT_LISTINGS_SQL}) GROUP BY type
"""

TOP_RATED_SQL = f"""
SELECT (row_number() OVER (ORDER BY raters DESC, listing_id))::INTEGER AS rank, listing_id, title, raters
FROM (SELECT listing_id, title, people::BIGINT AS raters FROM ({CURRENT_LISTINGS_SQL}) WHERE {digits("people")})
ORDER BY raters DESC, listing_id LIMIT 10
"""

_PRICE_TEXT = "regexp_replace(price, '^[\\x00-\\x20\\x{a0}\\x{3000}]+|[\\x00-\\x20\\x{a0}\\x{3000}]+$', '', 'g')"
_NUM = "([0-9]+(?:\\.[0-9]+)?)"


def _currency_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUM}元') OR regexp_full_match({t}, 'CNY {_NUM}') THEN 'CNY' "
        f"WHEN regexp_full_match({t}, 'USD {_NUM}') THEN 'USD' "
        f"WHEN regexp_full_match({t}, 'NT\\$ {_NUM}') THEN 'TWD' END"
    )


def _amount_sql(t: str) -> str:
    known = " OR ".join(
        f"regexp_full_match({t}, '{pat}')" for pat in (f"{_NUM}元", f"CNY {_NUM}", f"USD {_NUM}", f"NT\\$ {_NUM}", _NUM)
    )
    return (
        f"CASE WHEN {t} = '免费' THEN 0::DECIMAL(12,2) "
        f"WHEN {known} THEN TRY_CAST(regexp_extract({t}, '{_NUM}', 1) AS DECIMAL(12,2)) END"
    )


PRICE_AMOUNT_SQL = f"""
SELECT listing_id, crawled_at, price, {_currency_sql("t")} AS currency, {_amount_sql("t")} AS amount
FROM (SELECT *, {_PRICE_TEXT} AS t FROM ({CLEAN_LISTINGS_SQL}))
"""

CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT type, currency, count(*)::BIGINT AS listings, avg(amount)::DOUBLE AS avg_amount,
  min(amount) AS min_amount, max(amount) AS max_amount
FROM (
  SELECT type, {_currency_sql("t")} AS currency, {_amount_sql("t")} AS amount
  FROM (SELECT *, {_PRICE_TEXT} AS t FROM ({CURRENT_LISTINGS_SQL}))
) WHERE amount IS NOT NULL GROUP BY type, currency
"""
