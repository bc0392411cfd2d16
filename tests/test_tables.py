"""Table writes keep declared types and column order, including for an empty table."""

from __future__ import annotations

import pytest

from recitalytics.schemas import DAILY, RAW_LOG_LANDED
from recitalytics.sources.tables import create_table, read_table, scan_filtered, write_table

from tests.rows import T, raw_rows


def test_create_then_append_and_overwrite_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/daily"
    create_table(spark, path, DAILY)
    assert read_table(spark, path, DAILY).count() == 0
    assert read_table(spark, path, DAILY).schema.simpleString() == DAILY.simpleString()
    rows = spark.createDataFrame(
        [("u", "m", None, 1, None, None, None, None, None, None)], DAILY
    )
    assert write_table(rows, path, DAILY, "append", must_exist=True) == 1
    assert write_table(rows.unionByName(rows), path, DAILY, "append") == 2
    assert read_table(spark, path, DAILY).count() == 3
    assert write_table(rows, path, DAILY, "overwrite") == 1
    assert read_table(spark, path, DAILY).count() == 1


def test_writes_check_columns_mode_and_existence(spark, scratch_dir):
    rows = spark.createDataFrame([("u",)], "user_id string")
    with pytest.raises(ValueError, match="lacks declared columns"):
        write_table(rows, f"{scratch_dir}/t", DAILY)
    full = spark.createDataFrame([], DAILY)
    with pytest.raises(ValueError, match="mode"):
        write_table(full, f"{scratch_dir}/t", DAILY, "merge")
    with pytest.raises(ValueError, match="does not exist"):
        write_table(full, f"{scratch_dir}/missing", DAILY, must_exist=True)


def test_old_files_read_under_a_newer_schema(spark, scratch_dir):
    path = f"{scratch_dir}/raw"
    old = raw_rows(spark, [("a", "u", "m", "1", 1.0, T(2024, 1, 1))]).drop("load_id")
    old.write.parquet(path + "/load_id=1")
    read = read_table(spark, path, RAW_LOG_LANDED)
    assert read.where("device_type is null and app_version is null").count() == 1


def test_limit_zero_means_no_rows_and_none_means_all(spark):
    rows = raw_rows(spark, [("a", "u", "m", "1", 1.0, T(2024, 1, 1))] * 5)
    assert scan_filtered(rows, limit=0).count() == 0
    assert scan_filtered(rows, "id = 'a'", limit=None).count() == 5
    assert scan_filtered(rows, limit=3).count() == 3


def test_land_raw_stamps_and_partitions_by_load(spark, scratch_dir):
    import os

    from recitalytics.operators.history import raw_as_of_load
    from recitalytics.schemas import RAW_LOG
    from recitalytics.sources.tables import land_raw

    path = f"{scratch_dir}/raw"
    batch = raw_rows(spark, [("a", "u", "m", "1", 1.0, T(2024, 1, 1))] * 2).drop("extracted_at", "load_id")
    assert land_raw(batch, path, "2024-01-02 02:00:00", 20240102) == 2
    assert land_raw(batch, path, "2024-01-03 02:00:00", 20240103) == 2
    assert sorted(d for d in os.listdir(path) if d.startswith("load_id=")) == ["load_id=20240102", "load_id=20240103"]
    raw = read_table(spark, path, RAW_LOG)
    assert raw.count() == 4
    assert {(r.load_id, r.extracted_at) for r in raw.collect()} == {
        (20240102, T(2024, 1, 2, 2)), (20240103, T(2024, 1, 3, 2))}
    assert raw_as_of_load(raw, 20240102).count() == 2
