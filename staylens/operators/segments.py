"""Quartiles within groups of bookings: lead times per segment, and rates out of line for their room."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import percentage, round_half_up
from staylens.operators.quantiles import exact_quantiles, value_counts
from staylens.sources.tables import checkpoint_dir

_QUARTILES = (0.25, 0.5, 0.75)


def _quartiles(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(_group, n, q1, median, q3) of the values that are neither NULL nor NaN; `_group` is a struct, NULLs included.

    Values are counted before they are ranked, and a group's ranks come from
    many slices, so no group is held by one task.
    """
    real = F.col(value).cast("double")
    values = df.select(F.struct(*groups).alias("_group"), real.alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    checkpoint_dir(df.sparkSession)
    counts = value_counts(values, "_group").checkpoint()
    found = exact_quantiles(counts, _QUARTILES, "_group")
    return found.select("_group", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def lead_time_by_segment(bookings: DataFrame) -> DataFrame:
    """Mean and quartiles of lead time per market segment and channel, beside their share of cancellations.

    Both columns are taken as they stand, NULL being a value of its own. The
    share covers all rows of a group, the other figures those with a lead time.
    """
    groups = ["market_segment", "distribution_channel"]
    totals = bookings.groupBy(*groups).agg(
        F.count("lead_time").alias("n"),
        F.avg("lead_time").alias("mean_lead_time"),
        percentage(F.sum("is_canceled"), F.count("index")).alias("porcentaje_cancelaciones"),
    )
    quartiles = _quartiles(bookings, groups, "lead_time").drop("n")
    return (
        totals.withColumn("_group", F.struct(*groups))
        .join(quartiles, "_group", "left")
        .select(*groups, "n", "mean_lead_time", "q1", "median", "q3", "porcentaje_cancelaciones")
    )


def adr_outliers_by_room(bookings: DataFrame) -> DataFrame:
    """Bookings whose daily rate lies beyond the fences of their reserved room type and arrival year.

    The fences lie 1.5 times the distance of the quartiles outside them, and
    are rounded to 6 places, so that an error in the last bits decides nothing.
    Repeated bookings give repeated rows; NULL and NaN rates take no part.
    """
    groups = ["reserved_room_type", "arrival_date_year"]
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    fences = _quartiles(bookings, groups, "adr").select(
        "_group",
        round_half_up(F.col("q1") - reach, 6).alias("lower_fence"),
        round_half_up(F.col("q3") + reach, 6).alias("upper_fence"),
    )
    rates = bookings.where(F.col("adr").isNotNull() & ~F.isnan("adr")).select("index", *groups, "adr", F.struct(*groups).alias("_group"))
    return (
        rates.join(fences, "_group")
        .where((F.col("adr") < F.col("lower_fence")) | (F.col("adr") > F.col("upper_fence")))
        .select("index", *groups, "adr", "lower_fence", "upper_fence")
    )
