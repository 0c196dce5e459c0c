"""The end-to-end batch job: extract files -> validated rows -> profile -> prepared -> reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning
from staylens.plans.concurrent import run_all
from staylens.plans.extracts import load_extract_files
from staylens.plans.profile import profile_table, write_profile
from staylens.plans.publish import publish_reports


def run(spark: SparkSession, extracts: str | list[str], output_dir: str, root: str | None = None) -> DataFrame:
    """Load every extract file, profile and prepare the rows, and publish the three reports.

    Writes under `output_dir`: ``load/extract_rows`` (valid rows and the
    quarantine of rejected lines, see `loaded_rows`), ``profile/*`` (the raw rows' profiles) and
    ``reports/*.csv`` (the three report folders). Every write replaces its
    folder, so a rerun - also after a stop - leaves each folder holding only
    that run's output. Returns the reports stacked in long form.
    """
    base = output_dir.rstrip("/")
    raw = load_extract_files(spark, extracts, f"{base}/load", root=root)
    # The profile and the reports both read the loaded rows and nothing else:
    # they run side by side.
    _profile, long_reports = run_all(
        [
            lambda: write_profile(spark, profile_table(raw), f"{base}/profile"),
            lambda: publish_reports(spark, cleaning.prepare_bookings(raw), f"{base}/reports"),
        ]
    )
    return long_reports
