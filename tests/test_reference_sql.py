"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import pytest
from shelfline.plans import listings as PL
from shelfline.sinks.files import write_csv
from tests.support import assert_same, duck


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_csv_validity_matches_reference(spark, sf01, con, scratch):
    fields = ["type", "info", "title", "star", "people"]
    write_csv(spark.read.parquet(sf01 + "/book_listings.parquet").select(*fields), scratch + "/csv")
    assert_same(PL.csv_validity(spark, scratch + "/csv"), con, PL.VALIDITY_COUNTS_SQL)


def test_clean_batch_matches_reference(spark, sf01, con, scratch):
    cols = ["listing_id", "type", "info", "title", "star", "people", "crawled_at"]
    schema = "listing_id BIGINT, type STRING, info STRING, title STRING, star STRING, people STRING, crawled_at TIMESTAMP"
    write_csv(spark.read.parquet(sf01 + "/book_listings.parquet").select(*cols), scratch + "/csv")
    assert_same(PL.clean_batch(spark, scratch + "/csv", scratch + "/out", schema), con, PL.CLEAN_LISTINGS_SQL)
