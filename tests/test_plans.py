"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

import pytest

from staylens import jobs
from staylens.operators import changes, cleaning, profiling, reports
from staylens.plans.profile import profile_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bookings(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "reservations.parquet"))


def test_preparation_is_one_projection(spark, sf001):
    plan = _plan(cleaning.prepare_bookings(_bookings(spark, sf001)))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_rate_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.daily_rate_by_room_year(cleaning.prepare_bookings(_bookings(spark, sf001))))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(is_canceled,0)" in pushed
    assert "GreaterThanOrEqual(adr,0.0)" in pushed


def test_monthly_report_reads_only_its_columns(spark, sf001):
    plan = _plan(reports.cancellations_by_month(cleaning.prepare_bookings(_bookings(spark, sf001))))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(c.split(":")[0] for c in schema.split(",")) == sorted(
        ["index", "is_canceled", "arrival_date_year", "arrival_date_month"]
    )


def test_null_profiles_scan_once(spark, sf001):
    for df in (profiling.null_ratios(_bookings(spark, sf001)), profiling.null_counts(_bookings(spark, sf001))):
        assert _plan(df).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_audit",
        "compact_reservation_changes",
        "orphan_changes",
        "cancellations_by_month_current",
        "summary_stats",
    ],
)
def test_no_python_and_no_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("PythonUDF", "EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_change_merge_scans_bookings_once_and_salts_null_keys(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = changes.apply_changes(_bookings(spark, sf001), spark.read.parquet(os.path.join(sf001, "reservation_changes.parquet")))
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert plan.count("reservations.parquet") == 1
    join = next(line for line in plan.split("\n") if "SortMergeJoin" in line)
    assert "_salt" in join and "_salt_r" in join


def test_building_a_profile_runs_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("profile", "profile")
    try:
        profile_table(_bookings(spark, sf001).limit(3))
    finally:
        jobs_run = [j for j in spark.sparkContext.statusTracker().getJobIdsForGroup("profile")]
        spark.sparkContext.setJobGroup("", "")
    # Reading the schema of a Parquet table is a job of its own.
    assert len(jobs_run) <= 1
