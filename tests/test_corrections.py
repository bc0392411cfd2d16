"""Updates and corrections of stored tables, stopped after every step and run again."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recitalytics.operators.approx import active_users_between
from recitalytics.plans import active_users, journal, marts
from recitalytics.plans.builds import Warehouse, read_cleansed, read_daily
from recitalytics.plans.corrections import StoredTable, erase_users, undo_load
from recitalytics.plans.nightly import nightly_run
from recitalytics.plans.refresh import temporary_stages
from recitalytics.plans.upsert import merge_latest_versions
from recitalytics.schemas import DAILY, LIFETIME, RAW_LOG
from recitalytics.sources.tables import land_loads, read_table
from recitalytics.streaming.live_marts import follow_batch, keep_marts_live
from recitalytics.streaming.raw_stream import read_raw_stream

from tests.rows import NOW, T, raw_rows

LATER = "2024-03-07 03:00:00"


def row(rid, user, mantra, count, day, load, edited=0, hour=8):
    """A made-up log row: a session on a day of March, landed by a load and last edited on a later day."""
    time = None if day is None else T(2024, 3, day, hour)
    return (rid, user, mantra, count, 10.0, time, T(2024, 3, load, 2), load, time, T(2024, 3, 1 + edited, 9))


LOG = [
    row("a", "u1", "om", "1", 1, 2), row("b", "u1", "om", "2", 2, 3), row("c", "U1", "so", "3", 2, 3),
    row("d", "u2", "om", "4", 2, 3), row("e", None, "om", "5", 2, 3), row(None, "u2", "om", "6", 3, 4),
    row("f", "u2", "so", "7", None, 4), row("g", "u3", "so", "8", 3, 4), row("g", "u3", "so", "8", 3, 4),
    # Later loads: a re-sent row, an edit to another day and user, an unusable edit, a new session.
    row("a", "u1", "om", "1", 1, 5), row("b", "u4", "om", "9", 4, 5, edited=3), row("d", None, "om", "4", 2, 5, edited=3),
    row("h", "u5", "om", "x", 4, 5), row("i", "u2", "so", "1", 3, 5),
]


def facts(table, leave_out="processed_at"):
    return sorted(map(str, table.drop(leave_out).collect()))


def tables(spark, warehouse):
    return [facts(t) for t in (read_cleansed(spark, warehouse), read_daily(spark, warehouse), marts.read_lifetime(spark, warehouse))]


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step):
    """Let the journal replace ``step`` tables and stop before the next one."""
    apply, done = journal._apply, []

    def limited(*args):
        if len(done) == step:
            raise Stopped
        apply(*args)
        done.append(args)

    monkeypatch.setattr(journal, "_apply", limited)


def test_a_session_is_built_from_its_latest_usable_version(spark, scratch_dir):
    raw = raw_rows(spark, LOG)
    daily = marts.build_marts(spark, raw, Warehouse(f"{scratch_dir}/all"), NOW)
    found = sorted((r.user_id, r.mantra_name, r.event_date.day, r.total_count) for r in daily.collect())
    assert found == [("U1", "so", 2, 3), ("u1", "om", 1, 1), ("u2", "om", 2, 4), ("u2", "so", 3, 1), ("u3", "so", 3, 8), ("u4", "om", 4, 9)]
    shuffled = raw.unionByName(raw.where("id = 'b'")).orderBy(F.rand(1))
    assert facts(marts.build_marts(spark, shuffled, Warehouse(f"{scratch_dir}/again"), NOW)) == facts(daily)
    one_day = Warehouse(f"{scratch_dir}/nightly")
    nightly_run(spark, raw, one_day, day=dt.date(2024, 3, 2), now=NOW)
    assert facts(read_daily(spark, one_day)) == facts(daily.where("event_date = '2024-03-02'"))


@pytest.mark.parametrize("step", range(3))
def test_update_equals_a_full_build_also_after_a_stop(spark, scratch_dir, monkeypatch, step):
    raw, whole, updated = raw_rows(spark, LOG), Warehouse(f"{scratch_dir}/whole"), Warehouse(f"{scratch_dir}/updated")
    marts.build_marts(spark, raw, whole, NOW)
    marts.build_marts(spark, raw.where("load_id < 5"), updated, NOW)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, step)
        marts.update_marts(spark, raw, updated, 4, LATER)
    lifetime = marts.update_marts(spark, raw, updated, 4, LATER)
    assert tables(spark, updated) == tables(spark, whole)
    renewed = {(r.user_id, r.mantra_name) for r in lifetime.where(F.col("processed_at") == LATER).collect()}
    assert renewed == {("u1", "om"), ("u2", "so"), ("u4", "om")}
    if step == 0:
        before = facts(lifetime, "none")
        assert facts(marts.update_marts(spark, raw, updated, 5, "2024-03-09 03:00:00"), "none") == before


@pytest.mark.parametrize("step", range(4))
def test_undoing_a_load_leaves_tables_that_never_held_it(spark, scratch_dir, monkeypatch, step):
    raw, log = raw_rows(spark, LOG).where("user_id is not null and (count != 'x' or count is null)"), f"{scratch_dir}/raw"
    warehouse, clean = Warehouse(f"{scratch_dir}/tables"), Warehouse(f"{scratch_dir}/clean")
    land_loads(raw, log, 2, 5)
    marts.replace_all_tables(spark, raw, warehouse, NOW, audited=False)
    marts.replace_all_tables(spark, raw.where("load_id != 4"), clean, NOW, audited=False)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, step)
        undo_load(spark, log, warehouse, 4, NOW)
    report = undo_load(spark, log, warehouse, 4, NOW)
    assert [tuple(r) for r in report.collect()] == [(dt.date(2024, 3, 3), 2, 1, 2, 1)]
    assert tables(spark, warehouse) == tables(spark, clean)
    assert read_table(spark, log, RAW_LOG).where("load_id = 4").count() == 0
    if step == 0:
        assert undo_load(spark, log, warehouse, 4, NOW).count() == 0 == undo_load(spark, log, warehouse, 99, NOW).count()
        assert tables(spark, warehouse) == tables(spark, clean)


@pytest.mark.parametrize("step", range(3))
def test_erased_users_are_in_no_file(spark, scratch_dir, monkeypatch, step):
    raw, root = raw_rows(spark, LOG), f"{scratch_dir}/tables"
    warehouse = Warehouse(root)
    land_loads(raw, f"{root}/raw", 2, 5)
    with temporary_stages(spark):
        marts.build_marts(spark, raw, warehouse, NOW)
    stored = {
        "recitation_log": StoredTable(f"{root}/raw", RAW_LOG, "load_id"),
        "daily": StoredTable(f"{root}/marts/daily_recitations", DAILY, "event_date"),
        "lifetime": StoredTable(f"{root}/marts/lifetime_recitations", LIFETIME),
    }
    others = {n: facts(read_table(spark, t.path, t.schema).where("lower(user_id) != 'u1' or user_id is null")) for n, t in stored.items()}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_at(patch, step)
        erase_users(spark, stored, {"U1", "nobody"}, warehouse.journal)
    report = erase_users(spark, stored, {"u1", "NOBODY"}, warehouse.journal)
    assert {tuple(r) for r in report.collect()} == {("recitation_log", 14, 4, 10), ("daily", 6, 2, 4), ("lifetime", 6, 2, 4)}
    for name, table in stored.items():
        assert facts(read_table(spark, table.path, table.schema)) == others[name]
    for folder in [t.path for t in stored.values()] + [f"{warehouse.journal}/rows-{i}" for i in range(3)]:
        assert spark.read.parquet(folder).where("lower(user_id) = 'u1'").count() == 0
    if step == 0:
        assert {r.rows_erased for r in erase_users(spark, stored, {"u1"}, warehouse.journal).collect()} == {0}


def test_a_merge_stopped_between_two_days_leaves_each_id_once(spark, scratch_dir, monkeypatch):
    from recitalytics.plans import upsert

    path = f"{scratch_dir}/latest"
    first, moved = raw_rows(spark, [row("x", "u", "m", "1", 1, 2)]), raw_rows(spark, [row("x", "u", "m", "2", 3, 4, edited=3)])
    merge_latest_versions(spark, path, first)

    def half_done(spark, rows, path, schema, days, new_days=None):
        rows.write.mode("append").partitionBy("event_date").parquet(path)  # the old day is not emptied
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(upsert, "replace_days", half_done)
        merge_latest_versions(spark, path, moved)
    assert [(r["count"], r.versions) for r in merge_latest_versions(spark, path, moved).collect()] == [("2", 2)]


def test_user_summaries_take_new_loads_and_answer_any_range(spark, scratch_dir):
    raw = raw_rows(spark, [*LOG, row("z", "", "om", "1", 1, 2)])
    active_users.add_users(spark, scratch_dir, raw.where("load_id < 4"))
    sketches = active_users.add_users(spark, scratch_dir, raw)
    for start, end, users in ((1, 1, 2), (1, 2, 4), (3, 4, 4), (1, 9, 7), (8, 9, 0)):
        found = active_users_between(sketches, dt.date(2024, 3, start), dt.date(2024, 3, end)).first().users
        assert found == users, (start, end)
    assert sketches.count() == 4


def test_live_tables_follow_the_stream(spark, scratch_dir):
    raw, whole, live = raw_rows(spark, LOG), Warehouse(f"{scratch_dir}/whole"), Warehouse(f"{scratch_dir}/live")
    files = []
    for first, last in ((2, 3), (4, 4), (5, 5)):
        land_loads(raw, f"{scratch_dir}/landing", first, last, by_load=False)
        for _ in range(2 if last == 5 else 1):  # the last run finds nothing new
            keep_marts_live(read_raw_stream(spark, f"{scratch_dir}/landing"), live, f"{scratch_dir}/checkpoint")
        files.append(len(list(Path(live.journal).rglob("*"))))
    marts.build_marts(spark, raw, whole, NOW)
    assert tables(spark, live) == tables(spark, whole)
    before = tables(spark, live)
    follow_batch(raw.where("load_id = 4"), live)  # delivered again
    assert tables(spark, live) == before
    assert max(files[1:]) - min(files[1:]) < 20
