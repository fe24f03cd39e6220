"""Housing listings: one current row per house and a per-district price summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.merge import latest_per_key

DISTRICT_SUMMARY_SQL_TEMPLATE = """
SELECT district,
       count(*) AS listings,
       count(total_price) AS priced,
       avg(total_price) AS avg_total_price,
       max(total_price) AS max_total_price
FROM {view}
GROUP BY district
"""


def current_homes(homes: DataFrame) -> DataFrame:
    """Latest crawl per house_id; ties broken by the columns in table order, nulls lowest."""
    return latest_per_key(homes, "house_id", ["crawled_at"])


def district_summary(spark: SparkSession, current: DataFrame, view: str = "home_current") -> DataFrame:
    """Per district (null is a group): listings, priced rows, mean and max total price, in SQL."""
    current.createOrReplaceTempView(view)
    return spark.sql(DISTRICT_SUMMARY_SQL_TEMPLATE.format(view=view))


# Floor area text such as '89.52平米' (square metres).
AREA_PATTERN = "^([0-9]+(?:\\.[0-9]+)?)平米\\z"


def price_per_area(current: DataFrame) -> DataFrame:
    """Per district: listings, rows with a parsed positive area and a price, and their
    mean price per square metre in yuan (total_price is in units of 10,000 yuan)."""
    area = F.when(F.regexp_like(F.col("area"), F.lit(AREA_PATTERN)), F.regexp_extract("area", AREA_PATTERN, 1).cast("double"))
    unit = F.when((area > 0) & F.col("total_price").isNotNull(), F.col("total_price") * F.lit(10000.0) / area)
    return current.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(unit).alias("measured"),
        F.avg(unit).alias("avg_price_per_m2"),
    )


def best_crawls(homes: DataFrame) -> DataFrame:
    """One row per house and crawl time; of rows tied on both, the one the current table prefers."""
    rest = [c for c in homes.columns if c not in ("house_id", "crawled_at")]
    best = homes.groupBy("house_id", "crawled_at").agg(F.max(F.struct(*rest)).alias("best"))
    return best.select(*[F.col(c) if c in ("house_id", "crawled_at") else F.col("best." + c).alias(c) for c in homes.columns])


def price_periods(homes: DataFrame) -> DataFrame:
    """The periods in which each house kept its price: runs of equal prices in the order of its crawls.

    Each period keeps its crawls in ``seen``, from which :func:`merged_periods` can build it anew
    when a crawl from the middle of it comes in late.
    """
    crawled = best_crawls(homes)
    in_order = Window.partitionBy("house_id").orderBy("crawled_at")
    before = F.lag(F.struct("total_price")).over(in_order)
    starts = before.isNull() | ~before["total_price"].eqNullSafe(F.col("total_price"))
    numbered = crawled.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(in_order))
    periods = numbered.groupBy("house_id", "period").agg(
        F.min("crawled_at").alias("valid_from"),
        F.first("total_price").alias("total_price"),
        F.count(F.lit(1)).alias("crawls"),
        F.collect_list(F.struct(*homes.columns)).alias("seen"),
    )
    ends = F.lead("valid_from").over(Window.partitionBy("house_id").orderBy("valid_from"))
    return periods.select("house_id", "valid_from", ends.alias("valid_to"), "total_price", "crawls", "seen")


def merged_periods(periods: DataFrame) -> DataFrame:
    """Periods of several batches of crawls as one history; order and repeats of batches don't matter."""
    return price_periods(periods.select(F.inline("seen")))
