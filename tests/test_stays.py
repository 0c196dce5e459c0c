"""Occupancy, pace, segments and history on small tables worked out by hand. All bookings are made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from staylens.operators import changes, history, occupancy, segments
from staylens.schema import CHANGE_SCHEMA, CHANGE_VALUE_COLUMNS

PREPARED = (
    "hotel string, is_canceled int, arrival_date_year int, arrival_date_month_num int, arrival_date_day_of_month int, "
    "stays_in_weekend_nights int, stays_in_week_nights int, total_huespedes int, adr double, lead_time int, reservation_status_date string"
)


def stay(hotel="Inn", canceled=0, date=(2017, 2, 27), nights=(1, 2), guests=2, adr=50.0, lead=10, status=None):
    return (hotel, canceled, *date, *nights, guests, adr, lead, status)


def test_nights_of_some_stays(spark):
    rows = [
        stay(),
        stay(" Inn ", date=(2017, 3, 1), nights=(0, 1), guests=None, adr=-5.0),
        stay(None, nights=(0, 1), guests=None, adr=float("nan")),
        stay(nights=(0, 0)),
        stay(canceled=1),
        stay(canceled=None),
    ]
    apart = [stay(date=(2017, 2, 29)), stay(date=(2017, 0, 1)), stay(date=(None, 1, 1)), stay(nights=(None, 1)), stay(nights=(3, -1)), stay(nights=(2**31 - 1, 2**31 - 1))]
    prepared = spark.createDataFrame(rows + apart, PREPARED)
    found = {(r.hotel, str(r.night)): tuple(r)[2:] for r in occupancy.nightly_occupancy(prepared).collect()}
    assert found == {
        ("Inn", "2017-02-27"): (1, 2, 50.0, 50.0),
        ("Inn", "2017-02-28"): (1, 2, 50.0, 50.0),
        ("Inn", "2017-03-01"): (2, 2, 50.0, 50.0),
        (None, "2017-02-27"): (1, None, None, None),
    }
    assert occupancy.unplaced_stays(prepared).count() == len(apart)
    assert occupancy.nightly_occupancy(prepared.limit(0)).count() == 0


def test_a_stay_of_a_million_nights(spark):
    prepared = spark.createDataFrame([stay(nights=(999_000, 1_000)), stay()], PREPARED)
    total = occupancy.nightly_occupancy(prepared).agg(F.sum("rooms"), F.max("night"), F.max("rooms")).first()
    assert tuple(total) == (1_000_003, dt.date(2017, 2, 27) + dt.timedelta(999_999), 2)


def test_bookings_on_the_books(spark):
    rows = [
        stay(lead=40),
        stay(lead=40, canceled=1, status="20/02/2017"),  # seven days before arrival
        stay(lead=0, canceled=1, status="05/03/2017"),
        stay(lead=None),
        stay(canceled=1),
        stay(date=(2017, 2, 30)),
    ]
    found = {r.days_before: (r.booked, r.on_books) for r in occupancy.booking_pace(spark.createDataFrame(rows, PREPARED)).collect()}
    assert found == {0: (3, 2), 7: (2, 1), 14: (2, 2), 30: (2, 2), 60: (0, 0), 90: (0, 0), 180: (0, 0), 365: (0, 0)}


def test_quartiles_of_groups_with_nulls(spark):
    rows = [(k, None, "Direct", k, k % 2) for k in range(5)] + [(9, None, None, None, None), (None, "Group", None, 7, 1)]
    found = segments.lead_time_by_segment(
        spark.createDataFrame(rows, "index long, market_segment string, distribution_channel string, lead_time int, is_canceled int")
    )
    assert {tuple(r) for r in found.collect()} == {
        (None, "Direct", 5, 2.0, 1.0, 2.0, 3.0, 40.0),
        (None, None, 0, None, None, None, None, None),
        ("Group", None, 1, 7.0, 7.0, 7.0, 7.0, None),
    }


def test_rates_out_of_line_within_their_group(spark):
    rates = [10.0, 11.0, 12.0, 13.0, 14.0]
    rows = [(k, room, year, rate * scale) for room, year, scale in (("A", 2016, 1), (None, 2016, 10), ("A", None, 100)) for k, rate in enumerate(rates)]
    rows += [(50, "A", 2016, 120.0), (50, "A", 2016, 120.0), (None, None, 2016, -1.0), (52, "A", None, float("nan")), (53, "A", None, None)]
    found = segments.adr_outliers_by_room(spark.createDataFrame(rows, "index long, reserved_room_type string, arrival_date_year int, adr double"))
    # Both high rates widen the fences of their own group to -71.75 and 150.25.
    assert [tuple(r) for r in found.collect()] == [(None, None, 2016, -1.0, 65.0, 165.0)]


def change(key, minute, change_id, op="update", **values):
    at = dt.datetime(2018, 1, 1) + dt.timedelta(minutes=minute)
    return (change_id, key, at, at, op, *[values.get(c) for c in CHANGE_VALUE_COLUMNS])


def test_versions_of_a_booking(spark):
    rows = [
        change(1, 5, 11, adr=80.0),
        change(1, 0, 10, reservation_status="Confirmed", adr=70.0),
        change(1, 5, 12, " UPDATE", reservation_status="Canceled"),
        change(1, 5, 9, adr=60.0, is_canceled=1),  # of the same minute, but an earlier change
        change(1, 9, 13, "Delete"),
        change(1, 12, 14, adr=90.0),
        change(1, 3, 15, "merge", adr=1.0),
        change(2, 1, 16, is_canceled=0),
    ]
    rows.append(rows[0])
    found = history.reservation_history(spark.createDataFrame(rows, CHANGE_SCHEMA)).orderBy("index", "valid_from").collect()
    minute = lambda at: None if at is None else int((at - dt.datetime(2018, 1, 1)).total_seconds() // 60)
    assert [(r["index"], minute(r.valid_from), minute(r.valid_to), r.deleted, r.is_canceled, r.reservation_status, r.adr) for r in found] == [
        (1, 0, 5, False, None, "Confirmed", 70.0),
        (1, 5, 9, False, 1, "Canceled", 80.0),
        (1, 9, 12, True, 1, "Canceled", 80.0),
        (1, 12, None, True, 1, "Canceled", 90.0),
        (2, 1, None, False, 0, None, None),
    ]


def test_a_key_with_a_third_of_the_feed_spans_slices(spark):
    pick = random.Random(3)
    rows = []
    for k in range(3000):
        key = 7 if k % 3 == 0 else pick.randint(8, 900)
        rows.append(change(key, pick.randint(0, 4000), k, pick.choice(["update"] * 300 + ["delete"]), **{c: v for c, v in (("adr", float(k)), ("is_canceled", k % 2)) if pick.random() < 0.02}))
    expected = {}
    for key in {r[1] for r in rows}:
        held, gone = {}, False
        own = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for r in own:
            gone |= r[4] == "delete"
            held.update({c: v for c, v in zip(CHANGE_VALUE_COLUMNS, r[5:], strict=True) if v is not None})
            expected[key, r[2]] = gone, held.get("is_canceled"), held.get("adr")
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA)
    found = history.reservation_history(feed).collect()
    assert {(r["index"], r.valid_from): (r.deleted, r.is_canceled, r.adr) for r in found} == expected and len(found) == len(expected)
    starts = {}
    for r in sorted(found, key=lambda r: (r["index"], r.valid_from), reverse=True):
        assert r.valid_to == starts.get(r["index"])
        starts[r["index"]] = r.valid_from
    last = {r["index"]: (r.deleted, *[r[c] for c in CHANGE_VALUE_COLUMNS]) for r in found if r.valid_to is None}
    assert last == {r["index"]: (r.deleted, *[r[c] for c in CHANGE_VALUE_COLUMNS]) for r in changes.compact_changes(feed).collect()}
