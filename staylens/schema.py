"""Column names and types of the booking tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 columns of a booking export, in file order, with the types a CSV
# reader infers for them.
BOOKING_FIELDS: list[tuple[str, T.DataType]] = [
    ("index", T.LongType()),
    ("hotel", T.StringType()),
    ("is_canceled", T.IntegerType()),
    ("lead_time", T.IntegerType()),
    ("arrival_date_year", T.IntegerType()),
    ("arrival_date_month", T.StringType()),
    ("arrival_date_week_number", T.IntegerType()),
    ("arrival_date_day_of_month", T.IntegerType()),
    ("stays_in_weekend_nights", T.IntegerType()),
    ("stays_in_week_nights", T.IntegerType()),
    ("adults", T.IntegerType()),
    ("children", T.DoubleType()),
    ("babies", T.IntegerType()),
    ("meal", T.StringType()),
    ("country", T.StringType()),
    ("market_segment", T.StringType()),
    ("distribution_channel", T.StringType()),
    ("is_repeated_guest", T.IntegerType()),
    ("previous_cancellations", T.IntegerType()),
    ("previous_bookings_not_canceled", T.IntegerType()),
    ("reserved_room_type", T.StringType()),
    ("assigned_room_type", T.StringType()),
    ("booking_changes", T.IntegerType()),
    ("deposit_type", T.StringType()),
    ("agent", T.DoubleType()),
    ("company", T.DoubleType()),
    ("days_in_waiting_list", T.IntegerType()),
    ("customer_type", T.StringType()),
    ("adr", T.DoubleType()),
    ("required_car_parking_spaces", T.IntegerType()),
    ("total_of_special_requests", T.IntegerType()),
    ("reservation_status", T.StringType()),
    ("reservation_status_date", T.StringType()),
]

BOOKING_COLUMNS: list[str] = [name for name, _ in BOOKING_FIELDS]

BOOKING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BOOKING_FIELDS])

# The header line of an extract file: the column names joined by commas.
EXTRACT_HEADER = ",".join(BOOKING_COLUMNS)

# Columns of the booking status change feed.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("index", T.LongType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("is_canceled", T.IntegerType(), True),
        T.StructField("reservation_status", T.StringType(), True),
        T.StructField("reservation_status_date", T.StringType(), True),
        T.StructField("adr", T.DoubleType(), True),
        T.StructField("assigned_room_type", T.StringType(), True),
    ]
)

# Booking columns that a change event may overwrite.
CHANGE_VALUE_COLUMNS: list[str] = [
    "is_canceled",
    "reservation_status",
    "reservation_status_date",
    "adr",
    "assigned_room_type",
]

# Key column of a booking.
KEY = "index"
