"""Physical plans: no Python in the hot path, one scan where promised, pushed filters,
and the shuffles each keyed job is meant to take."""

import contextlib
import io
import re
from shelfline.plans import actions as PA
from shelfline.plans import listings as PL
from shelfline.sinks.files import write_csv
from shelfline.operators.keyed import cogroup


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def nodes(p: str, name: str) -> int:
    """How many operators named ``name`` the plan has (one details heading each)."""
    return len(re.findall(r"^\(\d+\) " + re.escape(name), p, flags=re.M))


def test_validity_reads_the_file_once(spark, sf001, scratch):
    fields = ["type", "info", "title", "star", "people"]
    write_csv(spark.read.parquet(sf001 + "/book_listings.parquet").select(*fields), scratch + "/csv")
    p = plan(PL.csv_validity(spark, scratch + "/csv"))
    assert nodes(p, "Scan csv") == 1
    assert "SinglePartition" in p  # partial counts per task, one final merge


def test_cogroup_is_one_shuffle(spark):
    left = spark.createDataFrame([("a", 1)], "k string, v int")
    right = spark.createDataFrame([("a", "x")], "k string, w string")
    p = plan(cogroup(left, right, "k", "v", "w"))
    assert nodes(p, "Exchange") == 1


def test_keyed_aggregates_combine_map_side(spark, sf001):
    p = plan(PA.user_num_sum_count(spark, sf001))
    assert nodes(p, "HashAggregate") >= 2  # partial before the shuffle, final after


def test_recovery_exchanges_events_once(spark, sf001):
    df = PA.error_recovery(spark, sf001)
    exchanges = re.findall(r"^Arguments: (hashpartitioning.*)", plan(df), flags=re.M)
    assert not [e for e in exchanges if "offset" in e]  # none only to find repeated messages
    assert len([e for e in exchanges if "family" in e]) == 2
    df.collect()
    assert df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange") == 1


def test_hot_names_join_on_name_and_salt(spark, sf01):
    from shelfline.operators import accounts as U
    from shelfline.operators.actions import events

    feed = spark.read.parquet(sf01 + "/action_feed.parquet")
    users = spark.read.parquet(sf01 + "/site_users.parquet")
    hot = U.hot_action_names(feed)
    assert hot, "the monitoring account sends a tenth of all actions"
    p = plan(U.user_action_pairs(users, events(feed), hot))
    assert re.search(r"Left keys \[2\]: \[__name#\d+, __salt#\d+\]", p)
    assert re.search(r"Right keys \[2\]: \[username#\d+, __salt#\d+\]", p)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
