"""The exploratory profile of a raw table, in long form and as separate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import boxplot, duplicates, profiling
from staylens.plans.concurrent import run_all

PROFILE_COLUMNS = ["section", "column_name", "metric", "value"]
_BOX_METRICS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def profile_table(df: DataFrame, key: str = "index") -> dict[str, Callable[[], DataFrame]]:
    """How to make every profile of `df`: shape, summary, schema, nulls, duplicates, box.

    Nothing runs until a profile is asked for: box statistics run jobs of their
    own before they return, which would hold up the others.
    """
    return {
        "shape": lambda: profiling.table_shape(df),
        "summary": lambda: profiling.summary_stats(df),
        "schema": lambda: profiling.schema_report(df),
        "nulls": lambda: profiling.null_ratios(df),
        "duplicates": lambda: duplicates.duplicate_audit(df, key),
        "box": lambda: boxplot.box_stats(df),
    }


def profile_long(profile: dict[str, DataFrame]) -> DataFrame:
    """Stack shape, NULL ratios, duplicate counts and box statistics as (section, column_name, metric, value)."""
    null_s = F.lit(None).cast("string")
    shape = profile["shape"].select(
        F.lit("shape").alias("section"), null_s.alias("column_name"),
        F.inline(F.array(
            F.struct(F.lit("n_rows").alias("metric"), F.col("n_rows").cast("double").alias("value")),
            F.struct(F.lit("n_columns").alias("metric"), F.col("n_columns").cast("double").alias("value")),
        )),
    )
    nulls = profile["nulls"].select(
        F.lit("nulls").alias("section"), "column_name", F.lit("null_ratio").alias("metric"),
        F.col("null_ratio").cast("double").alias("value"),
    )
    dup = profile["duplicates"].select(
        F.lit("duplicates").alias("section"), null_s.alias("column_name"),
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ["n_rows", "n_distinct_keys", "n_distinct_rows"]
        ])),
    )
    box = profile["box"].select(
        F.lit("box").alias("section"), "column_name",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in _BOX_METRICS
        ])),
    ).where((F.col("metric") == "n") | F.col("value").isNotNull())
    return shape.unionByName(nulls).unionByName(dup).unionByName(box).select(*PROFILE_COLUMNS)


def write_profile(spark: SparkSession, profile: dict[str, Callable[[], DataFrame]], output_dir: str) -> dict[str, DataFrame]:
    """Make and write each profile table as Parquet under `output_dir`, replacing earlier output.

    All of it runs concurrently. Returns the tables read back, so that what
    is built from them next does not compute the profiles again.
    """
    base = output_dir.rstrip("/")

    def writer(name: str, make: Callable[[], DataFrame]) -> Callable[[], None]:
        return lambda: make().write.mode("overwrite").parquet(f"{base}/{name}")

    run_all([writer(name, make) for name, make in profile.items()])
    return {name: spark.read.parquet(f"{base}/{name}") for name in profile}
