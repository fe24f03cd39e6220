"""Housing-listing jobs: current table and district summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import homes as H
from shelfline.plans.listings import crawl_batches
from shelfline.sinks.buckets import read_buckets, upsert_buckets
from shelfline.sources.tables import read_table
from shelfline.workspace import run_folder

#: Parts of the tables that crawls update.
BUCKETS = 8

HOME_COLUMNS = [
    "house_id", "title", "district", "community", "layout", "area", "total_price",
    "unit_price", "floor_info", "built", "followers", "crawled_at",
]


def listing_current(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keep a current housing table: upsert the crawls batch by batch keyed by
    house_id and return the final version."""
    table = table or run_folder(spark, "current-homes")
    for batch in crawl_batches(read_table(spark, data_dir, "home_listings")):
        upsert_buckets(spark, table, batch, "house_id", H.current_homes, BUCKETS)
    return read_buckets(spark, table)


def price_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keep a table of the periods in which each house had one price: every batch of crawls
    updates the houses it names. Returns the final history."""
    table = table or run_folder(spark, "home-prices")
    for batch in crawl_batches(read_table(spark, data_dir, "home_listings")):
        upsert_buckets(spark, table, H.price_periods(batch), "house_id", H.merged_periods, BUCKETS)
    return read_buckets(spark, table).drop("seen")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current housing rows computed in one merge, without storing a table."""
    return H.current_homes(read_table(spark, data_dir, "home_listings"))


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district over current housing rows: listings and price statistics, in SQL."""
    return H.district_summary(spark, current(spark, data_dir))


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district over current housing rows: mean price per square metre."""
    return H.price_per_area(current(spark, data_dir))


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in HOME_COLUMNS[1:-1])

HOME_CURRENT_SQL = f"""
SELECT {", ".join(HOME_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY crawled_at DESC, {_ORDER}) AS rn FROM home_listings
) WHERE rn = 1
"""

PRICE_HISTORY_SQL = f"""
WITH crawls AS (
  SELECT house_id, crawled_at, total_price FROM (
    SELECT *, row_number() OVER (PARTITION BY house_id, crawled_at ORDER BY {_ORDER}) AS rn FROM home_listings
  ) WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR total_price IS DISTINCT FROM lag(total_price) OVER w AS starts
  FROM crawls WINDOW w AS (PARTITION BY house_id ORDER BY crawled_at)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY house_id ORDER BY crawled_at) AS period FROM marked
), periods AS (
  SELECT house_id, min(crawled_at) AS valid_from, any_value(total_price) AS total_price, count(*)::BIGINT AS crawls
  FROM numbered GROUP BY house_id, period
)
SELECT house_id, valid_from, lead(valid_from) OVER (PARTITION BY house_id ORDER BY valid_from) AS valid_to, total_price, crawls
FROM periods
"""

DISTRICT_SUMMARY_SQL = f"""
SELECT district, count(*)::BIGINT AS listings, count(total_price)::BIGINT AS priced,
  avg(total_price) AS avg_total_price, max(total_price) AS max_total_price
FROM ({HOME_CURRENT_SQL}) GROUP BY district
"""

HOME_LISTINGS_SQL = f"SELECT {", ".join(HOME_COLUMNS)} FROM home_listings"

PRICE_PER_AREA_SQL = f"""
SELECT district, count(*)::BIGINT AS listings, count(u)::BIGINT AS measured, avg(u) AS avg_price_per_m2
FROM (
  SELECT district, CASE WHEN a > 0 AND total_price IS NOT NULL THEN total_price * 10000.0 / a END AS u
  FROM (SELECT *, CASE WHEN regexp_full_match(area, '([0-9]+(?:\\.[0-9]+)?)平米')
                       THEN regexp_extract(area, '([0-9]+(?:\\.[0-9]+)?)', 1)::DOUBLE END AS a
        FROM ({HOME_CURRENT_SQL}))
) GROUP BY district
"""
