"""Landing history, versions, repeats, quarantine, names and exact medians, checked by brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from recitalytics.functions.names import fold_text
from recitalytics.operators import history, names
from recitalytics.operators.quantiles import lower_quantile
from recitalytics.plans.upsert import merge_latest_versions
from recitalytics.sources.tables import read_raw_log

from tests.rows import T, raw_rows


def test_as_of_reads_follow_landing_order(spark, sf0001):
    raw = read_raw_log(spark, sf0001)
    loads = sorted({(r.load_id, r.extracted_at) for r in raw.select("load_id", "extracted_at").distinct().collect()})
    n = loads[len(loads) // 2][0]
    by_load = history.raw_as_of_load(raw, n)
    last = max(t for load, t in loads if load <= n)
    assert by_load.exceptAll(history.raw_as_of_time(raw, last)).count() == 0
    assert history.raw_as_of_time(raw, last).exceptAll(by_load).count() == 0
    assert history.raw_as_of_time(raw, "2000-01-01 00:00:00").count() == 0
    assert history.raw_as_of_time(raw, last).count() <= history.raw_as_of_time(raw, loads[-1][1]).count()


def test_latest_version_prefers_latest_edit(spark):
    rows = raw_rows(spark, [
        ("a", "u", "m", "1", 1.0, T(2024, 1, 1), T(2024, 1, 2, 2), 1, T(2024, 1, 1), None),
        ("a", "u", "m", "2", 2.0, T(2024, 1, 1), T(2024, 1, 3, 2), 2, T(2024, 1, 1), T(2024, 1, 2)),
        ("a", "u", "m", "3", 3.0, T(2024, 1, 1), T(2024, 1, 4, 2), 3, T(2024, 1, 1), None),
        ("b", "u", "m", "1", 1.0, T(2024, 1, 1), T(2024, 1, 2, 2), 1, T(2024, 1, 1), None),
        ("b", "u", "m", "5", 1.0, T(2024, 1, 1), T(2024, 1, 3, 2), 2, T(2024, 1, 1), None),
        (None, "u", "m", "1", 1.0, T(2024, 1, 1)),
    ])
    got = {r.id: (r["count"], r.versions) for r in history.latest_version_per_id(rows).collect()}
    assert got == {"a": ("2", 3), "b": ("5", 2)}


def test_incremental_merge_equals_one_merge(spark, sf0001, scratch_dir):
    raw = read_raw_log(spark, sf0001)
    middle = raw.agg(F.percentile_approx("load_id", 0.5)).first()[0]
    once = merge_latest_versions(spark, f"{scratch_dir}/once", raw)
    merge_latest_versions(spark, f"{scratch_dir}/twice", raw.where(F.col("load_id") <= middle))
    twice = merge_latest_versions(spark, f"{scratch_dir}/twice", raw.where(F.col("load_id") > middle))
    key = ["id", "updated_at", "extracted_at", "load_id", "versions"]
    assert once.select(key).exceptAll(twice.select(key)).count() == 0
    assert once.count() == twice.count() == raw.where("id is not null").select("id").distinct().count()


def test_quarantine_splits_the_whole_log(spark, odd_dir):
    raw = read_raw_log(spark, odd_dir)
    quarantined, passing = history.quarantine_split(raw)
    assert quarantined.count() + passing.count() == raw.count()
    assert passing.where("id is null or user_id is null or mantra_name is null").count() == 0
    assert passing.groupBy("id").count().where("count > 1").count() == 0
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= set(history.QUARANTINE_REASONS) and "no_id" in reasons


def test_bad_count_text_is_quarantined(spark):
    rows = raw_rows(spark, [("a", "u", "m", "lots", 1.0, T(2024, 1, 1)), ("b", "u", "m", " 7 ", 1.0, T(2024, 1, 1))])
    got = {r.id: r.reason for r in history.label_quarantine(rows).collect()}
    assert got == {"a": "bad_count", "b": None}


def test_exact_duplicates_law(spark, odd_dir):
    raw = read_raw_log(spark, odd_dir)
    dups = history.exact_duplicate_rows(raw)
    surplus = dups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert surplus == raw.count() - raw.distinct().count()


def test_resend_conflicts_ignore_landing_columns(spark):
    rows = raw_rows(spark, [
        ("a", "u", "m", "1", 1.0, T(2024, 1, 1), T(2024, 1, 2), 1),
        ("a", "u", "m", "1", 1.0, T(2024, 1, 1), T(2024, 1, 3), 2),
        ("b", "u", "m", "1", 1.0, T(2024, 1, 1), T(2024, 1, 2), 1),
        ("b", "u", "m", "2", 1.0, T(2024, 1, 1), T(2024, 1, 3), 2),
        ("b", "u", "m", "2", 1.0, T(2024, 1, 1), T(2024, 1, 4), 3),
    ])
    got = {r.id: (r.copies, r.versions) for r in history.resend_conflicts(rows).collect()}
    assert got == {"b": (3, 2)}


def test_name_variants_match_python_folding(spark, odd_dir):
    raw = read_raw_log(spark, odd_dir)
    counts = {}
    for r in raw.select("mantra_name").collect():
        if r[0]:
            counts[r[0]] = counts.get(r[0], 0) + 1
    groups = {}
    for spelling, rows in counts.items():
        groups.setdefault(fold_text(spelling), []).append((spelling, rows))
    expected = {
        folded: (len(v), sum(n for _, n in v), min(v, key=lambda x: (-x[1], x[0].encode("utf-8")))[0])
        for folded, v in groups.items() if len(v) >= 2
    }
    got = {r.folded_name: (r.spellings, r.rows, r.top_spelling) for r in names.mantra_name_variants(raw).collect()}
    assert got == expected and got


def test_folding_rules():
    decomposed = "Om Namá  Shivaya "
    assert fold_text(decomposed) == "om namá shivaya"
    assert fold_text("\tGreat\nCompassion ") == "great compassion"


def test_lower_quantile_is_exact(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        n = [1, 2, 5, 3001][g]
        rows += [(g, rng.choice([rng.randrange(-10**7, 10**10), 5, 2**21])) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = {r.g: r.m for r in lower_quantile(df, ["g"], "v", 0.5, "m").collect()}
    for g in range(4):
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == values[math.ceil(len(values) / 2) - 1]


def test_merge_moves_edited_sessions_between_days(spark, scratch_dir):
    path = f"{scratch_dir}/latest"
    first = raw_rows(spark, [
        ("a", "u", "m", "1", 1.0, T(2024, 1, 1, 8), T(2024, 1, 2), 1, T(2024, 1, 1), T(2024, 1, 1)),
        ("b", "u", "m", "1", 1.0, None, T(2024, 1, 2), 1, T(2024, 1, 1), T(2024, 1, 1)),
        ("c", "u", "m", "1", 1.0, T(2024, 1, 3, 8), T(2024, 1, 4), 2, T(2024, 1, 3), T(2024, 1, 3)),
    ])
    merge_latest_versions(spark, path, first)
    edits = raw_rows(spark, [
        ("a", "u", "m", "2", 1.0, T(2024, 1, 2, 8), T(2024, 1, 5), 3, T(2024, 1, 1), T(2024, 1, 4)),
        ("b", "u", "m", "3", 1.0, T(2024, 1, 3, 9), T(2024, 1, 5), 3, T(2024, 1, 1), T(2024, 1, 4)),
    ])
    merged = merge_latest_versions(spark, path, edits)
    got = {r.id: (r["count"], r.versions, r.recitation_timestamp) for r in merged.collect()}
    assert got == {
        "a": ("2", 2, T(2024, 1, 2, 8)),
        "b": ("3", 2, T(2024, 1, 3, 9)),
        "c": ("1", 1, T(2024, 1, 3, 8)),
    }
    assert merged.count() == 3


def test_quarantine_of_one_day_matches_the_whole_log(spark, odd_dir):
    from recitalytics.operators.cleanse import window_predicate

    raw = read_raw_log(spark, odd_dir)
    day = "2025-03-10"
    subset = raw.where(window_predicate(day, day))
    by_day = history.label_quarantine(raw, subset)
    whole = history.label_quarantine(raw).where(window_predicate(day, day))
    assert by_day.count() == subset.count() > 0
    assert by_day.exceptAll(whole).count() == 0 and whole.exceptAll(by_day).count() == 0


def test_only_rows_with_few_candidate_ids_are_compared(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("s"), "id").alias("id")).unionByName(spark.createDataFrame([(None,)], "id string"))
    wanted = rows.where("id like 's1999%'")
    marked = history.may_be_among(rows, wanted)
    assert marked.count() == 20_001 and marked.where("candidate").count() < 40
    assert {r.id for r in history.with_id_among(rows, wanted).collect()} == {r.id for r in wanted.collect()}
