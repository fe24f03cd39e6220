"""Envelope operators on made-up feeds with heavy repeats, and versioned upserts."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shelfline.operators import messages as M
from shelfline.operators.merge import latest_per_key
from shelfline.sinks.buckets import read_buckets, upsert_buckets

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def feed(spark, rows):
    # Envelope rows made up for the test: (partition, offset, value text, copies).
    out = []
    for p, o, v, copies in rows:
        b = None if v is None else bytearray(v.encode())
        out += [(None, b, "t", p, o, T0 + dt.timedelta(seconds=o), 0)] * copies
    return spark.createDataFrame(out, SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ordered_first_survives_crowding_repeats(spark):
    # The first message is repeated far more often than the first top-k holds.
    f = feed(spark, [(0, 0, "a", 200), (0, 1, "b", 1), (0, 2, "c", 3), (1, 0, "d", 1)])
    got = [tuple(r) for r in M.ordered_first(f, 3).collect()]
    assert got == [(0, 0, T0), (0, 1, T0 + dt.timedelta(seconds=1)), (0, 2, T0 + dt.timedelta(seconds=2))]
    assert M.ordered_first(f, 10).count() == 4
    assert M.ordered_first(f.limit(0), 2).count() == 0


def test_partition_offsets_counts_messages_once(spark):
    f = feed(spark, [(0, 5, "a", 3), (0, 7, "b", 1), (1, 2, "c", 2)])
    got = {r[0]: tuple(r[1:4]) for r in M.partition_offsets(f).collect()}
    assert got == {0: (2, 5, 7), 1: (1, 2, 2)}


def test_first_per_value_counts_resends(spark):
    f = feed(spark, [(0, 1, "x", 2), (1, 0, "x", 1), (0, 3, "y", 1), (0, 4, None, 1), (0, 5, "", 1)])
    got = {(r[0], r[1]): r[3] for r in M.first_per_value(f).collect()}
    assert got == {(1, 0): 1, (0, 3): 0}


def test_distinct_messages_keeps_one_copy(spark):
    f = feed(spark, [(0, 1, "x", 4), (0, 2, "x", 1)])
    assert M.distinct_messages(f, ["value"]).count() == 2
    lines = [r[2] for r in M.audit_line(M.distinct_messages(f, ["value"])).orderBy("offset").collect()]
    assert lines == ["t--0--1--x", "t--0--2--x"]
    nulls = feed(spark, [(3, 9, None, 1)])
    assert M.audit_line(nulls).collect()[0][2] == "t--3--9--null"


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    a = spark.createDataFrame([(1, T0, "old"), (2, T0, "x")], "id long, ts timestamp, v string")
    b = spark.createDataFrame([(1, T0 + dt.timedelta(days=1), "new"), (3, T0, "y")], "id long, ts timestamp, v string")

    def upsert(table, *batches):
        for batch in batches:
            upsert_buckets(spark, scratch + table, batch, "id", lambda rows: latest_per_key(rows, "id", ["ts"]), 4)
        return bag(read_buckets(spark, scratch + table))

    once = upsert("/t1", a, b)
    assert upsert("/t1", b) == once == upsert("/t2", b, a)
    assert {r["id"]: r["v"] for r in read_buckets(spark, scratch + "/t2").collect()} == {1: "new", 2: "x", 3: "y"}
    assert read_buckets(spark, scratch + "/t2").where(F.col("id") == 1).count() == 1


def test_republished_events_keep_json_types(spark):
    import json

    from shelfline.operators.actions import republished

    # Event payloads made up for the test.
    values = [
        '{"uuid":"u1","header":{"produceTime":1772332576616,"userId":"a","userType":null},"body":{"num":5,"eventName":"x"}}',
        '{"uuid":"u2","header":{"produceTime":"17723"},"body":{"num":"1","resourceName":"书.txt"},"extra":1}',
        "{bad",
        "[1]",
    ]
    f = feed(spark, [(0, i, v, 1) for i, v in enumerate(values)])
    got = [json.loads(r["value"]) for r in republished(f).orderBy("value").collect()]
    assert got == [
        {"uuid": "u1", "header": {"produceTime": 1772332576616, "userId": "a"}, "body": {"num": 5, "eventName": "x"}},
        {"uuid": "u2", "header": {"produceTime": 17723}, "body": {"num": "1", "resourceName": "书.txt"}},
    ]


def test_which_json_values_are_corrupt(spark):
    from shelfline.operators.actions import parse_actions

    # Made-up messages: the text, and the user id it holds if it is a sound object.
    good = {
        '{"uuid":"u","header":"x","body":{"num":"1"}}': None,
        '{"uuid":"u","uuid":"v","z":{"a":1,"a":2},"header":{"userId":"k"}}': "k",
        ' {"header":{"userId":"a","userId":"b"}} ': "b",
        "{}": None,
    }
    bad = ['{"uuid":"u"} junk', '{"uuid":"u"}]', '{"uuid":"u"},{"uuid":"v"}', "{bad", "[1]", "null", "", "],[", None]
    rows = [("t", 0, i, None if x is None else bytearray(x.encode())) for i, x in enumerate([*good, *bad])]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    parsed = parse_actions(feed.selectExpr("*", "current_timestamp() AS timestamp")).orderBy("offset").collect()
    assert [r.corrupt for r in parsed] == [False] * len(good) + [True] * len(bad)
    assert [r.user_id for r in parsed[: len(good)]] == list(good.values()) and parsed[0].num == "1"


def test_only_one_whole_object_is_a_sound_message(spark):
    from shelfline.functions.jsonvalue import parse_json_object

    # Message texts made up for the test.
    texts = {
        '{"uuid":"x"}] {}': True, '{"uuid":"x"}], [{}': True, '{"uuid":"x"} y': True, '{"uuid":"x"}}': True,
        '{"uuid":"x"}, {"uuid":"y"}': True, '{"list":[{"a":1}],"uuid":"x"}': False, '{"uuid":"x"}\n': False, "[]": True,
    }
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = df.select("value", parse_json_object(F.col("value"), "uuid STRING")[1].alias("corrupt")).collect()
    assert {r.value: r.corrupt for r in got} == texts
