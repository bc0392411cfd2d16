"""Cleansing, the daily mart and the lifetime summary on hand-made edge rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recitalytics.operators.cleanse import activity_rows, cleanse
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.schemas import CLEANSED, DAILY, LIFETIME

from tests.rows import EDGE_ROWS, NOW, T, WINDOW, raw_rows


@pytest.fixture()
def edge(spark):
    return raw_rows(spark, EDGE_ROWS)


def test_cleanse_keeps_window_rows_with_id_and_time(edge):
    out = cleanse(edge, *WINDOW)
    assert out.schema.simpleString() == CLEANSED.simpleString()
    assert sorted(r.id for r in out.collect()) == ["1", "2", "3", "4", "5", "6"]


def test_halves_round_away_from_zero(spark):
    rows = raw_rows(spark, [
        ("a", "u", "m", " 2.5 ", 2.5, T(2024, 1, 1)),
        ("b", "u", "m", "-2.5", -2.5, T(2024, 1, 1)),
        ("c", "u", "m", "4294967296", 0.49, T(2024, 1, 1)),
        ("d", "u", "m", "108.0", 1440.5, T(2024, 1, 1)),
    ])
    got = {r.id: (r["count"], r.duration_minutes) for r in cleanse(rows).collect()}
    assert got == {"a": (3, 3), "b": (-3, -3), "c": (4294967296, 0), "d": (108, 1441)}


def test_count_text_that_is_not_a_number_fails(spark):
    rows = raw_rows(spark, [("a", "u", "m", "twelve", 1.0, T(2024, 1, 1))])
    with pytest.raises(Exception, match="not a number"):
        cleanse(rows).collect()


def test_midnight_reading_ends_at_midnight_of_the_last_day(edge):
    ids = sorted(r.id for r in cleanse(edge, *WINDOW, end_bound="midnight").collect())
    assert ids == ["1", "2", "3", "4", "6"]
    one_day = cleanse(edge, dt.date(2024, 3, 1), dt.date(2024, 3, 1), end_bound="midnight")
    assert [r.id for r in one_day.collect()] == ["1"]


def test_daily_rollup_matches_hand_computed_rows(edge):
    daily = daily_rollup(cleanse(edge, *WINDOW), NOW, *WINDOW)
    assert daily.schema.simpleString() == DAILY.simpleString()
    got = {
        (r.user_id, r.event_date.isoformat()): (
            r.recitation_count, r.total_count, r.total_duration_minutes, r.avg_duration_minutes,
            r.first_recitation_timestamp.time().isoformat(), r.last_recitation_timestamp.time().isoformat(),
        )
        for r in daily.collect()
    }
    assert got == {
        ("1", "2024-03-01"): (2, 15, 3, 3.0, "00:00:00", "23:59:59.999999"),
        ("1", "2024-03-03"): (1, None, 7, 7.0, "12:00:00", "12:00:00"),
        ("1", "2024-03-05"): (2, 3, 30, 15.0, "00:00:00", "08:00:00"),
        ("2", "2024-03-02"): (1, 0, None, None, "09:00:00", "09:00:00"),
    }
    assert {r.processed_at for r in daily.collect()} == {dt.datetime(2024, 3, 6, 3)}


def test_lifetime_summary_matches_hand_computed_rows(edge):
    daily = daily_rollup(cleanse(edge, *WINDOW), NOW, *WINDOW)
    life = lifetime_summary(daily, NOW)
    assert life.schema.simpleString() == LIFETIME.simpleString()
    got = {r.user_id: r.asDict() for r in life.collect()}
    one = got["1"]
    assert (one["days_active"], one["total_sessions"], one["total_recitations"]) == (3, 3, 5)
    assert (one["total_count"], one["total_duration_minutes"], one["days_span"]) == (18, 40, 5)
    assert one["avg_session_duration"] == pytest.approx(40 / 3)
    assert (one["first_activity_date"], one["last_activity_date"]) == (dt.date(2024, 3, 1), dt.date(2024, 3, 5))
    two = got["2"]
    assert (two["days_active"], two["total_count"], two["total_duration_minutes"]) == (1, 0, None)
    assert two["avg_session_duration"] is None and two["days_span"] == 1


def test_lifetime_laws_hold_on_the_log(spark, sf0001):
    from recitalytics.sources.tables import read_raw_log

    cleansed = cleanse(read_raw_log(spark, sf0001))
    life = lifetime_summary(daily_rollup(cleansed, NOW), NOW)
    broken = life.where(
        (F.col("days_active") != F.col("total_sessions")) | (F.col("days_active") > F.col("days_span"))
    ).count()
    assert broken == 0
    assert life.agg(F.sum("total_recitations")).first()[0] == cleansed.count()


def test_activity_rows_keep_repeats(spark):
    rows = raw_rows(spark, [("a", "u", "m", "1", 1.0, T(2024, 1, 1))] * 3)
    assert activity_rows(rows).count() == 3


def test_bad_count_text_fails_whatever_the_ansi_setting(spark):
    rows = raw_rows(spark, [("a", "u", "m", "twelve", 1.0, T(2024, 1, 1))])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a number"):
            cleanse(rows).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_days_do_not_depend_on_the_session_time_zone(spark):
    rows = raw_rows(spark, [("a", "u", "m", "1", 1.0, T(2024, 3, 10, 2, 30))])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = activity_rows(rows).first()
        assert (row.event_date, row.recitation_timestamp) == (dt.date(2024, 3, 10), T(2024, 3, 10, 2, 30))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
