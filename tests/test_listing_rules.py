"""Listing cleaning: every edge case of the rules, CSV staging, and the table laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.operators import listings as L
from shelfline.operators.merge import merge_latest
from shelfline.plans import listings as PL
from shelfline.sinks.files import write_csv

# Listing records made up for the test: a valid base record and one change per case.
BASE = {"type": "tag: novel", "info": "A/2001/9", "title": "T", "star": "8.5", "people": "(12人评价)"}
BASE_OUT = {"name": "A", "date": "2001", "year": "2001", "price": "9", "type": "novel", "people": "12"}

# (changes to the base record, expected changes to the base output, reject reason)
CASES = [
    ({}, {}, None),
    ({"info": "Ann / Press / 2006-5 / 29.00元"}, {"name": "Ann ", "date": "2006-5", "year": "2006", "price": "29.00元"}, None),
    ({"info": "Ann / Tr / Press / 2012-8-1 / USD 9"}, {"name": "Ann ", "date": "2012-8-1", "year": "2012", "price": "USD 9"}, None),
    ({"info": "A/2001/9//"}, {}, None),
    ({"info": "A/2001/9/ "}, {"date": "9", "year": "9", "price": ""}, None),
    ({"info": "A//9"}, {"date": "", "year": ""}, None),
    ({"info": "A/2001年5月/9"}, {"date": "2001年5月", "year": "2001年5月"}, None),
    ({"info": "A/\t2001 -5\t/9"}, {"date": "2001 -5", "year": "2001 "}, None),
    ({"type": "a: b: c"}, {"type": "b"}, None),
    ({"people": "(少于10人评价)"}, {"people": "少于10"}, None),
    ({"people": "(12)"}, {"people": "12)"}, None),
    ({"people": "(人评价)"}, {"people": ""}, None),
    ({"info": "A/2001"}, None, "short_info"),
    ({"info": "A/2001/"}, None, "short_info"),
    ({"info": "A/-/9"}, None, "bad_date"),
    ({"type": "tag:novel"}, None, "bad_type"),
    ({"type": "tag: "}, None, "bad_type"),
    ({"type": None}, None, "bad_type"),
    ({"people": "12人评价"}, None, "bad_people"),
    ({"people": "(人"}, None, "bad_people"),
    ({"people": None}, None, "bad_people"),
    ({"info": None}, None, "null_info"),
    # Full-width colon and U+3000 are not separators or white space.
    ({"type": "标签：小说"}, None, "bad_type"),
    ({"type": "标签: 　小说 "}, {"type": "　小说"}, None),
]

def bag(df):
    return Counter(tuple(r) for r in df.collect())


SCHEMA = "listing_id BIGINT, type STRING, info STRING, title STRING, star STRING, people STRING"


def _frame(spark):
    rows = []
    for i, (change, _, _) in enumerate(CASES):
        rec = {**BASE, **change}
        rows.append((i, rec["type"], rec["info"], rec["title"], rec["star"], rec["people"]))
    return spark.createDataFrame(rows, SCHEMA)


def test_edge_cases(spark):
    out = {r["listing_id"]: r for r in L.assess(_frame(spark)).collect()}
    for i, (_, expect, reason) in enumerate(CASES):
        r = out[i]
        assert r["reject_reason"] == reason, (i, CASES[i])
        if reason is None:
            want = {**BASE_OUT, **expect}
            got = {k: r["clean_" + k] for k in want}
            assert got == want, (i, CASES[i])
            assert r["clean_ebook"] == "no" and r["clean_star"] == "8.5" and r["clean_title"] == "T"


def test_every_row_lands_once(spark, scratch):
    df = _frame(spark).withColumn("crawled_at", F.current_timestamp())
    schema = SCHEMA + ", crawled_at TIMESTAMP"
    write_csv(df, scratch + "/csv")
    clean_path, quarantine_path = PL.clean_csv_to_tables(spark, scratch + "/csv", scratch + "/out", schema)
    clean = PL.read_cleaned(spark, clean_path, ["listing_id"])
    quarantine = PL.read_quarantine(spark, quarantine_path, ["listing_id"])
    ids_clean = {r[0] for r in clean.collect()}
    ids_quarantine = {r[0] for r in quarantine.collect()}
    assert ids_clean.isdisjoint(ids_quarantine)
    assert ids_clean | ids_quarantine == set(range(len(CASES)))
    reasons = {r["listing_id"]: r["reject_reason"] for r in quarantine.collect()}
    assert reasons == {i: c[2] for i, c in enumerate(CASES) if c[2] is not None}


@pytest.mark.parametrize("split_at", [1, 7])
def test_cleaning_is_per_row(spark, split_at):
    df = _frame(spark)
    whole = L.clean(df, ["listing_id"])
    parts = L.clean(df.where(F.col("listing_id") < split_at), ["listing_id"]).unionByName(
        L.clean(df.where(F.col("listing_id") >= split_at), ["listing_id"])
    )
    assert bag(whole) == bag(parts)


def test_current_table_merge_laws(spark, sf001):
    clean = PL.clean_listings(spark, sf001)
    once = PL.current_listings(clean)
    early = clean.where(F.col("crawled_at") < F.lit("2026-05-01").cast("timestamp"))
    late = clean.where(F.col("crawled_at") >= F.lit("2026-05-01").cast("timestamp"))
    order = PL.CURRENT_ORDER
    forward = merge_latest(merge_latest(None, early, "listing_id", order), late, "listing_id", order)
    backward = merge_latest(merge_latest(None, late, "listing_id", order), early, "listing_id", order)
    twice = merge_latest(forward, late, "listing_id", order)
    expect = bag(once)
    assert bag(forward.select(*once.columns)) == expect
    assert bag(backward.select(*once.columns)) == expect
    assert bag(twice.select(*once.columns)) == expect


def test_reject_summary_laws(spark, sf001):
    summary = {r[0]: r[1] for r in PL.reject_summary(spark, sf001).collect()}
    total = spark.read.parquet(sf001 + "/book_listings.parquet").count()
    assert sum(summary.values()) == total
    assert summary.get("valid", 0) == PL.clean_listings(spark, sf001).count()


def test_price_amounts(spark):
    # Price texts made up for the test.
    prices = ["29.00元", "USD 9.14", "NT$ 52", "14.70", "免费", "9.99元\u00a0", "", "abc", "CNY 32.15", "USD 9.14元", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "listing_id long, price string")
    got = {r["listing_id"]: (r["currency"], None if r["amount"] is None else str(r["amount"])) for r in L.price_amount(df, ["listing_id"]).collect()}
    assert got == {
        0: ("CNY", "29.00"), 1: ("USD", "9.14"), 2: ("TWD", "52.00"), 3: (None, "14.70"), 4: (None, "0.00"),
        5: ("CNY", "9.99"), 6: (None, None), 7: (None, None), 8: ("CNY", "32.15"), 9: (None, None), 10: (None, None),
    }
