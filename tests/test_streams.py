"""Streams survive restarts and apply the event-time watermark per load."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from recitalytics.operators.cleanse import activity_rows
from recitalytics.schemas import columns_schema
from recitalytics.sources.tables import land_loads, load_ids, read_raw_log
from recitalytics.streaming import export_stream, raw_stream
from recitalytics.streaming.batch_state import BatchState

from tests.rows import T, raw_rows


def _landing_in_chunks(spark, raw, landing, run, chunks=3):
    loads = load_ids(raw)
    size = -(-len(loads) // chunks)
    for i in range(0, len(loads), size):
        land_loads(raw, landing, loads[i], loads[min(i + size, len(loads)) - 1])
        run(raw_stream.read_raw_stream(spark, landing))


def test_cleanse_stream_restarts_without_loss_or_repeats(spark, sf0001, scratch_dir):
    raw = read_raw_log(spark, sf0001)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"

    def run(stream):
        raw_stream.cleanse_stream_to_table(stream, sink, ckpt)

    _landing_in_chunks(spark, raw, f"{scratch_dir}/landing", run)
    run(raw_stream.read_raw_stream(spark, f"{scratch_dir}/landing"))  # a restart with nothing new
    got = raw_stream.read_cleansed_sink(spark, sink)
    expected = activity_rows(raw).drop("event_date")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_watermark_drops_rows_behind_earlier_loads(spark, scratch_dir):
    day = dt.timedelta(days=1)
    base = T(2024, 5, 10, 12)
    rows = raw_rows(spark, [
        ("a", "u", "m", "1", 1.0, base, base + day, 1),
        ("b", "u", "m", "1", 1.0, base - 3 * day, base + 2 * day, 2),          # behind 48 h: dropped
        ("c", "u", "m", "1", 1.0, base - 2 * day, base + 2 * day, 2),          # exactly at the mark: kept
        ("d", "u", "m", "1", 1.0, base + 5 * day, base + 6 * day, 3),
        ("e", "u", "m", "1", 1.0, base + 2 * day, base + 7 * day, 4),          # behind load 3's mark
        ("f", "u", "m", "1", 1.0, base + 4 * day, base + 7 * day, 4),
    ])
    landing, state, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    land_loads(rows, landing, 1, 2)
    raw_stream.rollup_stream_with_watermark(raw_stream.read_raw_stream(spark, landing), state, ckpt)
    land_loads(rows, landing, 3, 4)
    raw_stream.rollup_stream_with_watermark(raw_stream.read_raw_stream(spark, landing), state, ckpt)
    days = sorted((r.event_date, r.recitation_count) for r in raw_stream.read_rollup(spark, state).collect())
    assert days == [
        (dt.date(2024, 5, 8), 1), (dt.date(2024, 5, 10), 1), (dt.date(2024, 5, 14), 1), (dt.date(2024, 5, 15), 1),
    ]


def test_freshness_monitor_runs_per_load(spark, sf0001, scratch_dir):
    raw = read_raw_log(spark, sf0001)
    monitor, ckpt = f"{scratch_dir}/monitor", f"{scratch_dir}/ckpt"
    _landing_in_chunks(
        spark, raw, f"{scratch_dir}/landing", lambda s: raw_stream.freshness_stream_by_load(s, monitor, ckpt)
    )
    got = raw_stream.read_freshness_monitor(spark, monitor)
    assert got.count() == len(load_ids(raw))
    assert got.where("status not in ('fresh', 'stale')").count() == 0


def test_export_stream_lands_every_row_once(spark, sf0001, scratch_dir):
    sources = [f"{sf0001}/recitation_export_v{v}*.parquet" for v in (1, 2)]
    raw_path, ckpt = f"{scratch_dir}/raw", f"{scratch_dir}/ckpt"
    started = dt.datetime.now() - dt.timedelta(seconds=1)
    for _ in range(2):
        export_stream.land_export_stream(export_stream.read_export_streams(spark, *sources), raw_path, ckpt, 100)
    landed = export_stream.read_landed_raw(spark, raw_path)
    expected = sum(spark.read.parquet(s).count() for s in sources)
    assert landed.count() == expected
    assert landed.where(F.col("extracted_at") < F.lit(started.isoformat(sep=" ")).cast("timestamp_ntz")).count() == 0
    assert landed.where("load_id is null or notes is not null").count() == 0


def test_a_load_in_two_parts_counts_like_a_whole_one(spark, scratch_dir):
    day, base = dt.timedelta(days=1), T(2024, 5, 10, 12)
    parts = [
        [("a", "u", "m", "1", 1.0, base, base + day, 1)],
        [("b", "u", "m", "1", 1.0, base + 4 * day, base + 5 * day, 2)],
        [("c", "u", "m", "1", 1.0, base, base + 6 * day, 2)],  # behind load 2's own first part only
    ]
    results = []
    for name, steps in (("parts", parts), ("whole", [parts[0], parts[1] + parts[2]])):
        landing, state = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-state"
        for step in steps:
            raw_rows(spark, step).coalesce(1).write.mode("append").parquet(landing)
            stream = raw_stream.read_raw_stream(spark, landing)
            raw_stream.rollup_stream_with_watermark(stream, f"{state}/rollup", f"{state}/c1")
            raw_stream.freshness_stream_by_load(stream, f"{state}/times", f"{state}/c2")
        results.append((
            sorted(map(str, raw_stream.read_rollup(spark, f"{state}/rollup").collect())),
            sorted(map(str, raw_stream.read_freshness_monitor(spark, f"{state}/times").collect())),
        ))
    assert results[0] == results[1] and len(results[0][0]) == 2 and len(results[0][1]) == 2


def _per_key(parts):
    return parts.groupBy("key").agg(F.sum("n").alias("n"))


def test_state_stays_bounded_and_survives_a_stop_at_any_write(spark, scratch_dir):
    """Every write is stopped once, before it or with its folder half done, and the batch delivered again."""

    class Stopped(Exception):
        pass

    class Fragile(BatchState):
        def _store(self, rows, batch_id, folder):
            if (batch_id, folder) not in stopped:
                stopped.add((batch_id, folder))
                if batch_id % 2:
                    super()._store(rows.limit(0), batch_id, folder)
                    Path(f"{self.path}/{folder}/_SUCCESS").unlink()
                raise Stopped
            super()._store(rows, batch_id, folder)

    stopped = set()
    state = Fragile(f"{scratch_dir}/state", columns_schema("key string, n bigint, batch_id bigint"), _per_key, recent=3)
    for batch in range(11):
        rows = spark.createDataFrame([("all", 1), (f"k{batch % 2}", batch)], "key string, n bigint")
        while True:
            before = {r.key: r.n for r in _per_key(state.read(spark, batch)).collect()}
            assert before.get("all", 0) == batch
            try:
                state.write(rows, batch)
                break
            except Stopped:
                continue
        assert {r.key: r.n for r in _per_key(state.read(spark)).collect()} == {
            "all": batch + 1, **{f"k{i}": sum(range(i, batch + 1, 2)) for i in range(min(batch + 1, 2))}
        }
    assert len([f for f in Path(state.path).glob("*/*")]) == 5
    assert state.read(spark).count() <= 3 + 2 * 3
