"""Apply the change feed to the bookings and keep the merged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import changes
from staylens.plans.concurrent import run_all


def merge_changes(spark: SparkSession, bookings: DataFrame, feed: DataFrame, output_dir: str) -> DataFrame:
    """Write the merged bookings to `<output_dir>/bookings` and orphans to `<output_dir>/orphan_changes`.

    Both writes replace their folders, so a rerun after a stop leaves exactly
    one run's result. Returns the merged bookings read back from the table,
    which also cuts the lineage for whatever is computed from them next.
    """
    base = output_dir.rstrip("/")
    merged = changes.apply_changes(bookings, feed)
    orphans = changes.orphan_changes(bookings, feed)
    run_all(
        [
            lambda: merged.write.mode("overwrite").parquet(f"{base}/bookings"),
            lambda: orphans.write.mode("overwrite").parquet(f"{base}/orphan_changes"),
        ]
    )
    return spark.read.parquet(f"{base}/bookings")
