"""The command-line entry point."""

from __future__ import annotations

import tempfile

import pytest

from tests import fixture
from tillroll.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"delivery_speed", "customer_total_spend", "rating_merge", "courier_weekly_trend"} <= set(jobs)
    assert len(jobs) == 93


def test_runs_a_job_into_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/speed"
    assert main(["delivery_speed", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["order_id", "runner_id", "runner_average_speed"]


def test_every_job_has_a_description():
    from tillroll.__main__ import describe
    for name, fn in available_jobs().items():
        assert len(describe(name, fn).split()) >= 4, name


def test_parameters_reach_the_report(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fixture.write_tables(spark, folder)
    run = ["loyalty_points_promo", folder, "--set", "bonus_name=sushi", "--set"]
    for cutoff, points in (("2021-01-15", {"m1": 490, "m2": 100}), ("2021-02-01", {"m1": 490, "m2": 260})):
        assert main([*run, f"as_of={cutoff}", "--out", f"{folder}/{cutoff}"]) == 0
        assert {r[0]: r[1] for r in spark.read.parquet(f"{folder}/{cutoff}").collect()} == points
    for wrong in (["customer_total_spend", folder, "--set", "k=1"], [*run, "as_of"]):
        with pytest.raises(SystemExit):
            main(wrong)
