"""Properties of window builds over generated session rows (the rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recitalytics.plans.builds import Warehouse, build_daily_window, read_daily, rebuild_lifetime_summary

from tests.rows import raw_rows

START = dt.date(2024, 5, 1)
END = dt.date(2024, 5, 6)
NOW = "2024-05-07 03:00:00"

session = st.tuples(
    st.sampled_from(["u1", "u2", "u3"]),
    st.sampled_from(["Om", "om ", "Metta"]),
    st.one_of(st.none(), st.integers(-1, 300).map(str), st.sampled_from(["2.5", " 7 ", "108.0"])),
    st.one_of(st.none(), st.sampled_from([0.5, 1.5, 2.5, 10.0, -1.0, 61.25])),
    st.integers(-1 * 24 * 60, 7 * 24 * 60 - 1),
)


def _rows(spark, sessions):
    base = dt.datetime.combine(START, dt.time())
    return raw_rows(spark, [
        (f"s{i}", user, mantra, count, minutes, base + dt.timedelta(minutes=offset))
        for i, (user, mantra, count, minutes, offset) in enumerate(sessions)
    ])


def _table(spark, warehouse):
    cols = ["user_id", "mantra_name", "event_date", "recitation_count", "total_count", "total_duration_minutes"]
    return sorted(tuple(r) for r in read_daily(spark, warehouse).select(cols).collect())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(sessions=st.lists(session, min_size=1, max_size=25), split=st.integers(0, 4), data=st.data())
def test_split_rerun_and_untouched_days(spark, tmp_path_factory, sessions, split, data):
    root = str(tmp_path_factory.mktemp("prop"))
    raw = _rows(spark, sessions)
    whole = Warehouse(f"{root}/whole")
    build_daily_window(spark, raw, whole, START, END, NOW)
    expected = _table(spark, whole)

    build_daily_window(spark, raw, whole, START, END, NOW)
    assert _table(spark, whole) == expected

    parts = Warehouse(f"{root}/parts")
    middle = START + dt.timedelta(days=split)
    build_daily_window(spark, raw, parts, START, middle, NOW)
    build_daily_window(spark, raw, parts, middle + dt.timedelta(days=1), END, NOW)
    assert _table(spark, parts) == expected

    day = START + dt.timedelta(days=data.draw(st.integers(0, 5)))
    other = _rows(spark, data.draw(st.lists(session, min_size=0, max_size=5)))
    build_daily_window(spark, other, parts, day, day, NOW)
    assert [r for r in _table(spark, parts) if r[2] != day] == [r for r in expected if r[2] != day]

    life = rebuild_lifetime_summary(spark, whole, NOW)
    assert life.where(
        (F.col("days_active") != F.col("total_sessions")) | (F.col("days_active") > F.col("days_span"))
    ).count() == 0
    cleansed_rows = sum(1 for s in sessions if 0 <= s[4] < 6 * 24 * 60)
    assert (life.agg(F.sum("total_recitations")).first()[0] or 0) == cleansed_rows
