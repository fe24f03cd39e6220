"""Price history, shared readers, recovery, retention, exports, catalogue and large files. All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfline.operators import accounts, homes, reading
from shelfline.plans import feeds as PF
from shelfline.plans.homes import HOME_COLUMNS
from shelfline.sinks.buckets import read_buckets, upsert_buckets

DAY = dt.datetime(2026, 3, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_price_history_in_any_order_of_batches(spark, scratch):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        row = dict.fromkeys(HOME_COLUMNS) | {"house_id": rng.randint(1, 9), "total_price": rng.choice([None, 100.0, 200.0])}
        rows.append(tuple((row | {"crawled_at": DAY + dt.timedelta(days=rng.randint(0, 20)), "title": rng.choice("ab")}).values()))
    schema = ", ".join(f"{c} {'long' if c in ('house_id', 'followers') else 'double' if c == 'total_price' else 'timestamp' if c == 'crawled_at' else 'string'}" for c in HOME_COLUMNS)

    def stored(name, parts):
        for part in parts:
            upsert_buckets(spark, scratch + name, homes.price_periods(spark.createDataFrame(part, schema)), "house_id", homes.merged_periods, 3)
        return bag(read_buckets(spark, scratch + name).drop("seen"))

    parts = [rows[:100], rows[100:180], rows[180:]]
    once = stored("/once", [rows])
    assert stored("/late", [parts[2], parts[0], parts[2], parts[1], parts[0]]) == once
    by_house = defaultdict(list)
    for house, start, end, price, crawls in once:
        by_house[house].append((start, end, price, crawls))
    for house, periods in by_house.items():
        periods.sort()
        assert [p[1] for p in periods] == [p[0] for p in periods[1:]] + [None]
        assert all(a[2] != b[2] for a, b in zip(periods, periods[1:], strict=False))
        assert sum(p[3] for p in periods) == len({r[-1] for r in rows if r[0] == house})


EVENT = "topic string, partition int, offset long, user_id string, event_name string, resource_name string, produce_time long"


def events(spark, rows):
    return spark.createDataFrame([("t", 0, i, *r) for i, r in enumerate(rows)], EVENT)


def test_shared_readers_with_a_very_active_reader(spark, monkeypatch):
    monkeypatch.setattr(reading, "CHUNK", 7)
    rng = random.Random(3)
    rows = [("busy", "read", f"book {i}", 1) for i in range(60)] * 2
    rows += [(f"u{rng.randint(0, 30)}", rng.choice(["read", "download", "open"]), rng.choice(["book 1", "book 2", "x", None, "y"]), 1) for _ in range(300)]
    rows += [(None, "read", "x", 1), ("alone", "read", "only", 1)]
    of = defaultdict(set)
    for user, name, book, _ in rows:
        if user and book and name in ("read", "download"):
            of[book].add(user)
    expected = set()
    for book in of:
        others = sorted((-len(of[book] & of[o]), o) for o in of if o != book and of[book] & of[o])[:10]
        expected |= {(book, k, o, -n) for k, (n, o) in enumerate(others, 1)}
    got = bag(reading.also_read(reading.readers(events(spark, rows))))
    assert set(got) == expected and max(got.values()) == 1


def test_recovery_takes_the_next_success_across_time_slots(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["busy", "busy", "busy", "b", None]), rng.choice(["pay", "pay_error", "pay_error_error", "read", "read_error", "_error", "", None]),
         rng.choice(["r", None]), rng.choice([None, *range(60)])) for _ in range(700)
    ]
    expected = Counter()
    for i, (user, name, book, time) in enumerate(rows):
        if user and name and name.endswith("_error") and time is not None:
            later = [t for u, n, b, t in rows if u == user and n == name[: -len("_error")] and b == book and t is not None and t > time]
            expected[(0, i, user, name, book, time, min(later) - time if later else None)] += 1
    ev = events(spark, rows)
    assert bag(reading.error_recovery(ev.union(ev), slot_ms=7)) == expected
    assert bag(reading.error_recovery(ev.where("event_name IS NULL"))) == Counter()


def test_retention_counts_each_account_of_a_name(spark):
    users = spark.createDataFrame(
        [(1, "a", DAY), (2, "a", DAY + dt.timedelta(days=40)), (3, "b", DAY), (4, "c", DAY)], "user_id long, username string, created_at timestamp"
    )
    at = lambda month: int(dt.datetime(2026, month, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
    ev = events(spark, [("a", "x", None, at(3)), ("a", "x", None, at(3)), ("a", "x", None, at(5)), ("b", "x", None, at(2)), ("b", "x", None, None), ("C", "x", None, at(4))])
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert bag(accounts.retention(users, ev)) == Counter([(march, 0, 3, 1), (march, 2, 3, 1), (april, 1, 1, 1)])


def test_catalogue_counts_sum_to_their_sources(spark, sf001):
    books = PF.book_catalog(spark, sf001)
    counted = books.agg(F.sum("crawls"), F.sum("messages"), F.sum("lines")).first()
    sources = PF.clean_listings(spark, sf001), PF.listing_messages_clean(spark, sf001), PF.export_listings(spark, sf001).where("reject_reason IS NULL")
    assert tuple(counted) == tuple(s.count() for s in sources)
    assert books.count() == books.select("title", "name").distinct().count()
    assert all(r.types == sorted(set(r.types)) and r.years for r in books.collect())
