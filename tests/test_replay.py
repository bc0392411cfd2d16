"""The replay of requested runs equals applying each request as its own build, in order."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from recitalytics.plans.builds import AuditFailed, Warehouse, build_daily_window, read_daily, rebuild_lifetime_summary
from recitalytics.plans.pipeline import backfill_missing_days
from recitalytics.plans.replay import DECISIONS, replay_run_requests
from recitalytics.plans.table_history import daily_table_at, write_daily_history
from recitalytics.schemas import RUN_REQUESTS

from tests.rows import T, raw_rows

D = dt.date


def landed(day):
    return T(2024, 3, day, 2)


def at(day, hour=3):
    return T(2024, 3, day, hour)


def _raw(spark):
    return raw_rows(spark, [
        ("1", "u1", "a", "5", 1.0, T(2024, 3, 1, 8), landed(2), 20240302),
        ("2", "u1", "a", "6", 2.0, T(2024, 3, 1, 9), landed(2), 20240302),
        ("3", "u2", "b", "1", 3.0, T(2024, 3, 2, 7), landed(3), 20240303),
        ("4", "u2", "b", "1", 3.0, T(2024, 3, 1, 22), landed(5), 20240305),   # late for 03-01
        ("5", None, "b", "1", 3.0, T(2024, 3, 3, 7), landed(4), 20240304),    # breaks 03-03
        ("6", "u1", "a", "2", 4.0, T(2024, 3, 4, 7), landed(5), 20240305),
        ("6", "u1", "a", "2", 4.0, T(2024, 3, 4, 7), landed(6), 20240306),    # re-sent id
        ("7", "u3", "c", "9", 9.0, T(2024, 3, 5, 7), landed(6), 20240306),
        ("8", "u3", "c", "9", 9.0, T(2024, 3, 2, 23), landed(7), 20240307),   # late for 03-02
    ])


def _requests(spark):
    rows = [
        (1, at(2), "range", D(2024, 3, 1), D(2024, 3, 1)),
        (2, at(3), "range", D(2024, 3, 2), D(2024, 3, 2)),
        (3, at(4), "range", D(2024, 3, 3), D(2024, 3, 3)),     # fails: NULL user
        (4, at(5), "full", None, None),
        (5, at(5, 4), "backfill", D(2024, 3, 1), D(2024, 3, 5)),
        (6, at(6), "range", D(2024, 3, 4), D(2024, 3, 5)),     # fails: re-sent id
        (7, at(7), "range", D(2024, 3, 6), D(2024, 3, 2)),     # invalid window
        (8, at(8), "range", D(2024, 3, 1), D(2024, 3, 2)),
        (9, at(8), "backfill", D(2024, 3, 5), D(2024, 3, 5)),
    ]
    return spark.createDataFrame(rows, RUN_REQUESTS)


def _one_at_a_time(spark, raw, requests, warehouse):
    for r in sorted(requests.collect(), key=lambda r: (r.requested_at, r.run_id)):
        seen = raw.where(F.col("extracted_at") <= F.lit(r.requested_at.isoformat(sep=" ")).cast("timestamp_ntz"))
        now = r.requested_at
        try:
            if r.kind == "full":
                rebuild_lifetime_summary(spark, warehouse, now)
            elif r.start_ds is None or r.end_ds is None or r.start_ds > r.end_ds:
                continue
            elif r.kind == "range":
                build_daily_window(spark, seen, warehouse, r.start_ds, r.end_ds, now)
            elif r.kind == "backfill":
                backfill_missing_days(spark, seen, warehouse, r.start_ds, r.end_ds, now)
        except AuditFailed:
            continue
    return read_daily(spark, warehouse)


def test_replay_equals_sequential_builds(spark, scratch_dir):
    raw, requests = _raw(spark), _requests(spark)
    expected = _one_at_a_time(spark, raw, requests, Warehouse(f"{scratch_dir}/seq"))
    got = replay_run_requests(spark, raw, requests, Warehouse(f"{scratch_dir}/replay"))
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    days = {r.event_date for r in got.collect()}
    assert D(2024, 3, 3) not in days and D(2024, 3, 5) in days


def _fresh(spark, raw, requests, folder):
    return sorted(map(str, _one_at_a_time(spark, raw, requests, Warehouse(folder)).collect()))


def test_a_stop_while_decisions_are_written_is_made_good(spark, scratch_dir):
    raw, requests = _raw(spark), _requests(spark)
    expected = _fresh(spark, raw, requests, f"{scratch_dir}/seq")
    warehouse = Warehouse(f"{scratch_dir}/replay")
    replay_run_requests(spark, raw, requests, warehouse)
    (decisions,) = glob.glob(f"{scratch_dir}/replay/replay/decisions-*")
    spark.createDataFrame([], DECISIONS).write.mode("overwrite").parquet(decisions)  # as a stop leaves the folder
    for _ in range(2):  # the second time from the stored decisions
        assert sorted(map(str, replay_run_requests(spark, raw, requests, warehouse).collect())) == expected


def test_a_new_request_on_an_existing_warehouse_is_applied(spark, scratch_dir):
    raw, requests = _raw(spark), _requests(spark)
    warehouse = Warehouse(f"{scratch_dir}/replay")
    replay_run_requests(spark, raw, requests.where("run_id < 5"), warehouse)
    got = sorted(map(str, replay_run_requests(spark, raw, requests, warehouse).collect()))
    assert got == _fresh(spark, raw, requests, f"{scratch_dir}/seq")


def test_a_replay_sees_loads_that_landed_since_the_last_one(spark, scratch_dir):
    day = dt.date(2024, 3, 1)
    requests = spark.createDataFrame([(1, T(2024, 3, 5, 3), "range", day, day)], RUN_REQUESTS)
    rows = [(str(i), "u", f"m{i}", "5", 1.0, T(2024, 3, 1, 8), T(2024, 3, 2 + i, 2), i) for i in range(2)]
    warehouse = Warehouse(f"{scratch_dir}/replayed-twice")
    found = [replay_run_requests(spark, raw_rows(spark, rows[:n]), requests, warehouse).count() for n in (1, 2)]
    assert found == [1, 2]


def test_the_daily_table_can_be_read_as_each_request_left_it(spark, scratch_dir):
    raw, requests = _raw(spark), _requests(spark)
    history = write_daily_history(spark, raw, requests, f"{scratch_dir}/history")
    warehouse = Warehouse(f"{scratch_dir}/one-by-one")
    order = sorted(requests.collect(), key=lambda r: (r.requested_at, r.run_id))
    for request, following in zip(order, [*order[1:], None]):
        stood = _one_at_a_time(spark, raw, requests.where(F.col("run_id") == request.run_id), warehouse)
        if following is None or following.requested_at > request.requested_at:
            got = daily_table_at(history, request.requested_at).select(stood.columns)
            assert sorted(map(str, got.collect())) == sorted(map(str, stood.collect())), request
    assert history.where("valid_to is not null").count() > 0


def test_a_later_request_ends_rows_and_changes_no_others(spark, scratch_dir):
    raw, requests = _raw(spark), _requests(spark)
    before, after = (
        {(r.run_id, r.user_id, r.mantra_name, r.event_date): r for r in write_daily_history(
            spark, raw, requests.where(F.col("run_id") < last), f"{scratch_dir}/before-{last}").collect()}
        for last in (8, 10)
    )
    for key, row in before.items():
        now = after[key]
        assert row.valid_to == now.valid_to or (row.valid_to is None and now.valid_to == at(8))
        assert row[3:] == now[3:]
    assert not write_daily_history(spark, raw, requests.where("kind = 'full'"), f"{scratch_dir}/none").collect()
