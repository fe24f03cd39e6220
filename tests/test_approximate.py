"""Approximate jobs stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from shelfline.plans import actions as PA
from shelfline.plans import listings as PL


def test_daily_users_estimate_within_bound(spark, sf01):
    exact = {r["day"]: (r["users"], r["events"]) for r in PA.daily_active_users(spark, sf01).collect()}
    approx = {r["day"]: (r["users_estimate"], r["events"]) for r in PA.daily_active_users_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for day, (users, events) in exact.items():
        est, ev = approx[day]
        assert ev == events
        assert abs(est - users) <= 0.05 * users + 2


def test_rater_quantile_ranks_within_bound(spark, sf01):
    cur = PL.upsert_current(spark, sf01).where(F.col("people").rlike("^[0-9]+$"))
    values: dict[str, list[int]] = {}
    for r in cur.select("type", F.col("people").cast("long")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in PL.rater_quantiles(spark, sf01).collect():
        xs = sorted(values[r["type"]])
        n = len(xs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, (r["type"], got)
            tol = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tol
