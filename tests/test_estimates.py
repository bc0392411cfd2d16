"""Estimates stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from recitalytics.operators import approx, ranking
from recitalytics.operators.cleanse import activity_rows
from recitalytics.sources.tables import read_raw_log


def _within_rank(values, q, got):
    n = len(values)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    return got in values[lo - 1:hi]


def test_distinct_users_within_five_percent(spark, sf001):
    act = activity_rows(read_raw_log(spark, sf001))
    exact = {r.event_date: r.n for r in act.groupBy("event_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = approx.approx_daily_active_users(act).collect()
    assert len(est) == len(exact)
    for r in est:
        assert abs(r.active_users_estimate - exact[r.event_date]) <= 0.05 * exact[r.event_date]


def test_duration_quantiles_within_rank_bounds(spark, sf001):
    act = activity_rows(read_raw_log(spark, sf001))
    rows = act.where("mantra_name is not null and duration_minutes is not null")
    values = {}
    for r in rows.select("mantra_name", "duration_minutes").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for r in approx.approx_duration_quantiles(act).collect():
        vals = sorted(values[r.mantra_name])
        assert r.sessions == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, q, got), (r.mantra_name, q)


def test_lag_quantiles_within_rank_bounds(spark, sf0001):
    from recitalytics.functions import hours_between

    raw = read_raw_log(spark, sf0001)
    lags = raw.where("recitation_timestamp is not null and created_at is not null").select(
        F.to_date("recitation_timestamp").alias("d"),
        hours_between(F.col("created_at"), F.col("recitation_timestamp")).alias("lag"),
    )
    values = {}
    for r in lags.collect():
        values.setdefault(r.d, []).append(r.lag)
    for r in approx.approx_ingestion_lag_quantiles(raw).collect():
        vals = sorted(values[r.event_date])
        assert r.rows == len(vals)
        assert _within_rank(vals, 0.5, r.p50_lag_hours) and _within_rank(vals, 0.95, r.p95_lag_hours)


def test_heavy_hitters_are_exactly_the_users_above_one_percent(spark, odd_dir):
    act = activity_rows(read_raw_log(spark, odd_dir))
    total = act.count()
    shares = {r.user_id: r.n / total for r in act.groupBy("user_id").agg(F.count("*").alias("n")).collect() if r.user_id}
    got = {r.user_id: r.share_estimate for r in ranking.heavy_hitter_users(act).collect()}
    assert set(got) == {u for u, s in shares.items() if s >= 0.01}
    assert all(abs(got[u] - shares[u]) <= 0.001 for u in got)
