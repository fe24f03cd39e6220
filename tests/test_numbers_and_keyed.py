"""Number files and keyed aggregates on small literal inputs (results derived by hand)."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators import numbers as N
from shelfline.operators.keyed import cogroup, sum_count, sum_count_by_key


def test_file_mean_cases(spark):
    # File contents made up for the test.
    files = [
        ("f1", "1 2\r\n3 4\r\n"),
        ("f2", "10"),
        ("f3", "1 2\n"),
        ("f4", "1\n2"),
        ("f5", "1  2"),
        ("f6", ""),
        ("f7", " 1 2"),
        ("f8", "-1.5 n/a 2"),
    ]
    df = spark.createDataFrame(files, "file_path string, content string")
    assessed = N.assess_files(df)
    means = {r[0]: (r[1], r[2]) for r in N.file_mean(assessed).collect()}
    assert means == {"f1": (4, 2.5), "f2": (1, 10.0), "f3": (2, 1.5)}
    bad = {r[0]: (r[1], r[2]) for r in N.bad_files(assessed).collect()}
    assert bad == {"f4": (1, "1\n2"), "f5": (1, ""), "f7": (1, ""), "f8": (1, "n/a")}
    total = N.sum_count_global(assessed).collect()[0]
    assert (total[0], total[1]) == (10.0 + 10.0 + 3.0, 7)


def test_strict_mode_fails_on_bad_token(spark):
    df = spark.createDataFrame([("f", "1 x")], "file_path string, content string")
    with pytest.raises(Exception, match="not a number"):
        N.file_mean(N.assess_files(df), strict=True).collect()


def test_files_without_tokens_have_no_mean(spark):
    # File contents made up for the test.
    df = spark.createDataFrame([("a", " "), ("b", "\r\n"), ("c", "7\r\n"), ("d", None)], "file_path string, content string")
    assessed = N.assess_files(df)
    assert [tuple(r) for r in N.file_mean(assessed).collect()] == [("c", 1, 7.0)]
    assert N.bad_files(assessed).count() == 0
    assert tuple(N.sum_count_global(assessed).first()) == (7.0, 1)


def test_sums_and_counts_of_hot_null_and_overflowing_keys(spark):
    # Pairs made up for the test.
    most = 999_999_999_999_999_999
    rows = [("hot", 3)] * 500 + [("hot", -1)] * 100 + [(None, 5), ("none", None)] + [("big", most)] * 10
    rows += [("even", most)] * 10 + [("even", -most)] * 10
    pairs = spark.createDataFrame(rows, "who string, amount long").repartition(7)
    got = {r[0]: (r[1], r[2]) for r in sum_count_by_key(pairs, "who", "amount").collect()}
    assert got == {"hot": (1400, 600), None: (5, 1), "big": (None, 10), "even": (0, 20)}
    assert tuple(sum_count(pairs, "amount").first()) == (None, 631)
    assert tuple(sum_count(pairs.where("who = 'hot'"), "amount").first()) == (1400, 600)
    assert tuple(sum_count(pairs.where("who = 'none'"), "amount").first()) == (0, 0)


def test_cogroup_keeps_nulls_and_empty_sides(spark):
    # Pairs made up for the test.
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", None)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("c", "y"), (None, "z")], "k string, w string")
    got = {r["k"]: (r["left"], r["right"]) for r in cogroup(left, right, "k", "v", "w").collect()}
    assert got == {"a": ([1], ["x"]), None: ([2], ["z"]), "b": ([None], []), "c": ([], ["y"])}


def test_salted_join_equals_plain_join(spark):
    from collections import Counter

    from shelfline.operators.joins import hot_keys, salted_join

    # Events and accounts made up for the test: one very hot name held by two
    # accounts, a hot name with no account, cold names and null names.
    events = [(i, "hot") for i in range(300)] + [(1000 + i, "gone") for i in range(50)]
    events += [(2000 + i, f"n{i % 7}") for i in range(40)] + [(3000, None)]
    accounts = [(1, "hot"), (2, "hot"), (3, "n1"), (4, "n2"), (5, None), (6, "other")]
    big = spark.createDataFrame(events, "eid long, name string")
    small = spark.createDataFrame(accounts, "aid long, username string")
    hot = hot_keys(big, "name", 0.1)
    assert set(hot) == {"hot", "gone"}
    plain = big.join(small, big["name"] == small["username"]).select("eid", "aid")
    salted = salted_join(big, small, "name", "username", hot, ["eid"], salts=8).select("eid", "aid")
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
    assert salted.count() == 600 + 12  # 300 hot events x 2 accounts, 6 each for n1 and n2
