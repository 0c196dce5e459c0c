"""Rooms, guests and revenue by night, and bookings held at set days before arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import arrival_date

#: Days before arrival at which bookings are counted.
PACE_DAYS = (0, 7, 14, 30, 60, 90, 180, 365)
#: Nights that are listed at a time: a stay of any length never becomes one long list.
_NIGHTS_AT_ONCE = 1000
_LAST_NIGHT = "9999-12-31"


def _dated_stays(prepared: DataFrame) -> DataFrame:
    """Bookings that were not cancelled, with `_first`, `_nights` and whether they can be placed on nights."""
    weekend, week = F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")
    stays = prepared.where(F.col("is_canceled") == 0).withColumns(
        {"_first": arrival_date(), "_nights": F.when((weekend >= 0) & (week >= 0), weekend.cast("bigint") + week)}
    )
    fits = F.col("_nights") <= F.datediff(F.lit(_LAST_NIGHT).cast("date"), "_first") + 1
    return stays.withColumn("_placed", F.coalesce(fits, F.lit(False)))


def unplaced_stays(prepared: DataFrame) -> DataFrame:
    """Stays without a real arrival date, or with a missing, negative or endless number of nights."""
    return _dated_stays(prepared).where(~F.col("_placed")).drop("_first", "_nights", "_placed")


def nightly_occupancy(prepared: DataFrame) -> DataFrame:
    """(hotel, night, rooms, guests, revenue, mean_rate) for every hotel and night with a room taken.

    A booking that was not cancelled takes one room on each of its nights, the
    first being its arrival date. Spaces around a hotel's name don't count.
    Guests are summed where known; revenue and mean rate cover rates of zero
    and more. Stays that `unplaced_stays` lists are left out, and one of no
    nights takes no room.
    """
    stays = _dated_stays(prepared).where(F.col("_placed") & (F.col("_nights") > 0))
    rate = F.when((F.col("adr") >= 0) & ~F.isnan("adr"), F.col("adr"))
    stays = stays.select(F.trim("hotel").alias("hotel"), "_first", "_nights", "total_huespedes", rate.alias("_rate"))
    parts = stays.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_nights") - 1, F.lit(_NIGHTS_AT_ONCE).cast("bigint"))))
    until = F.least(F.col("_from") + _NIGHTS_AT_ONCE, F.col("_nights")) - 1
    nights = parts.withColumn("_night", F.explode(F.sequence("_from", until)))
    return nights.groupBy("hotel", F.date_add("_first", F.col("_night").cast("int")).alias("night")).agg(
        F.count(F.lit(1)).alias("rooms"),
        F.sum("total_huespedes").cast("bigint").alias("guests"),
        F.sum("_rate").alias("revenue"),
        F.avg("_rate").alias("mean_rate"),
    )


def booking_pace(prepared: DataFrame, days: Sequence[int] = PACE_DAYS) -> DataFrame:
    """(hotel, arrival_year, arrival_month, days_before, booked, on_books), zero counts included.

    `booked` counts the bookings made at least so many days before arrival,
    `on_books` those of them not cancelled by that day. Bookings need a real
    arrival date, a lead time and, if they were cancelled, the date of that.
    All counts come from one aggregation of the bookings.
    """
    cancelled_on = F.when(F.col("is_canceled") == 1, F.try_to_date("reservation_status_date", "dd/MM/yyyy"))
    usable = prepared.select(
        F.trim("hotel").alias("hotel"),
        F.col("arrival_date_year").alias("arrival_year"),
        F.col("arrival_date_month_num").alias("arrival_month"),
        "lead_time",
        "is_canceled",
        # How many days before arrival the booking was cancelled; negative after it.
        F.datediff(arrival_date(), cancelled_on).alias("_ahead"),
        arrival_date().alias("_arrival"),
    ).where("_arrival IS NOT NULL AND lead_time IS NOT NULL AND (is_canceled = 0 OR _ahead IS NOT NULL)")
    counts = []
    for d in days:
        booked = F.col("lead_time") >= d
        held = booked & ((F.col("is_canceled") == 0) | (F.col("_ahead") < d))
        counts += [F.count_if(booked).alias(f"_booked_{d}"), F.count_if(held).alias(f"_held_{d}")]
    wide = usable.groupBy("hotel", "arrival_year", "arrival_month").agg(*counts)
    rows = [F.struct(F.lit(int(d)).alias("days_before"), F.col(f"_booked_{d}").alias("booked"), F.col(f"_held_{d}").alias("on_books")) for d in days]
    return wide.select("hotel", "arrival_year", "arrival_month", F.inline(F.array(*rows)))
