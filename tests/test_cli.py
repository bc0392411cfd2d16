"""The command line runs a job and writes its result."""

from __future__ import annotations

import pytest

from recitalytics.__main__ import main


def test_job_command_writes_the_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/dau"
    assert main(["job", "analytics.daily_active_users", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["event_date", "active_users"]


def test_unknown_job_is_refused(spark, sf0001, scratch_dir):
    with pytest.raises(SystemExit):
        main(["job", "analytics.no_such_job", "--data", sf0001, "--out", f"{scratch_dir}/x"])
    with pytest.raises(SystemExit):
        main(["job", "daily_active_users", "--data", sf0001, "--out", f"{scratch_dir}/x"])
