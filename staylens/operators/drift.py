"""How far each column's values moved against the same month a year earlier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType
from pyspark.sql.window import Window

from staylens.functions.months import month_number
from staylens.operators.slices import range_slices
from staylens.sources.tables import checkpoint_dir

# Columns that name the booking or its dates, and so move by themselves.
NOT_COMPARED = ("index", "arrival_date_year", "arrival_date_month", "reservation_status_date")
#: Differences this small come from rounding.
LEAST = 1e-9


def _value_counts(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    """(month, column_name, value, n), with a NULL value for all that are missing."""
    held = df.select("month", *(F.col(name).cast(dtype).alias(name) for name in columns))
    value = F.nanvl("value", F.lit(None).cast("double")) if dtype == "double" else F.col("value")
    return (
        held.unpivot(["month"], list(columns), "column_name", "value")
        .select("month", "column_name", value.alias("value"))
        .groupBy("month", "column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def _beside_earlier(counts: DataFrame) -> DataFrame:
    """(series, value, now, before): how often each value occurs in a month and in the one a year earlier."""
    here = F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    later = F.struct((F.col("month") + 12).alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    return (
        counts.where("value IS NOT NULL")
        .select("column_name", "value", F.explode(F.array(here, later)).alias("at"))
        .groupBy(F.struct("column_name", "at.month").alias("series"), "value")
        .agg(F.sum("at.now").alias("now"), F.sum("at.before").alias("before"))
    )


def _running_counts(values: DataFrame) -> DataFrame:
    """`now` and `before` summed over all values up to each one, without one task for a whole series."""
    slices = range_slices(values, "series", "value")
    up_to = Window.partitionBy("_part", "series").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("series").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        slices.groupBy("_part", "series")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .select("_part", "series", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_carried") for name in ("now", "before")))
    )
    local = slices.select("_part", "series", *(F.sum(name).over(up_to).alias(name) for name in ("now", "before")))
    return local.join(carried, ["_part", "series"]).select(
        "series", *((F.col(name) + F.col(f"{name}_carried")).alias(name) for name in ("now", "before"))
    )


def _without_rounding(c: Column) -> Column:
    return F.when(F.abs(c) <= LEAST, F.lit(0.0)).otherwise(c)


def column_drift_by_month(bookings: DataFrame) -> DataFrame:
    """(arrival_year, arrival_month, column_name, distance, missing_change) for months that have a counterpart a year earlier.

    For numbers the distance is the largest gap between the two months' shares
    of values up to any point (Kolmogorov and Smirnov's statistic), for texts
    half the sum of the differences between the shares of each text (total
    variation). Both are 0 for equal values and 1 for values without overlap,
    and NULL if a month has no value. `missing_change` is how much the share of
    NULL and NaN values grew. Bookings without a readable arrival month take no
    part.
    """
    checkpoint_dir(bookings.sparkSession)
    number = month_number("arrival_date_month")
    placed = bookings.where(number > 0).where("arrival_date_year IS NOT NULL")
    placed = placed.withColumn("month", F.col("arrival_date_year").cast("long") * 12 + number - 1)
    compared = [field for field in bookings.schema if field.name not in NOT_COMPARED]
    numbers = [field.name for field in compared if isinstance(field.dataType, (IntegerType, DoubleType))]
    texts = [field.name for field in compared if isinstance(field.dataType, StringType)]
    number_counts = _value_counts(placed, numbers, "double").checkpoint()
    text_counts = _value_counts(placed, texts, "string").checkpoint()

    narrow = [counts.select("month", "column_name", "n", F.col("value").isNull().alias("missing")) for counts in (number_counts, text_counts)]
    totals = narrow[0].union(narrow[1]).groupBy("month", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("n_missing")
    )
    earlier = totals.select((F.col("month") + 12).alias("month"), "column_name", F.col("n_rows").alias("rows_before"), F.col("n_missing").alias("missing_before"))
    # One row per month and column.
    months = totals.join(earlier, ["month", "column_name"]).withColumn("series", F.struct("column_name", "month")).checkpoint()

    gap = F.abs(F.col("now") / (F.col("n_rows") - F.col("n_missing")) - F.col("before") / (F.col("rows_before") - F.col("missing_before")))
    both = months.where("n_rows > n_missing AND rows_before > missing_before")
    apart = lambda values, distance: values.join(both, "series").groupBy("series").agg(distance.alias("distance"))
    distances = apart(_running_counts(_beside_earlier(number_counts)), F.max(gap)).union(
        apart(_beside_earlier(text_counts), F.least(F.sum(gap) / 2, F.lit(1.0)))
    )
    return months.join(distances, "series", "left").select(
        F.floor(F.col("month") / 12).cast("int").alias("arrival_year"),
        (F.pmod("month", F.lit(12)) + 1).cast("int").alias("arrival_month"),
        "column_name",
        _without_rounding(F.col("distance")).alias("distance"),
        _without_rounding(F.col("n_missing") / F.col("n_rows") - F.col("missing_before") / F.col("rows_before")).alias("missing_change"),
    )
