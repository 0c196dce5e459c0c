-- NULLs per raw column; NaN and texts such as 'NA' are values.
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT
  count(*) - count("index") AS "index",
  count(*) - count("hotel") AS "hotel",
  count(*) - count("is_canceled") AS "is_canceled",
  count(*) - count("lead_time") AS "lead_time",
  count(*) - count("arrival_date_year") AS "arrival_date_year",
  count(*) - count("arrival_date_month") AS "arrival_date_month",
  count(*) - count("arrival_date_week_number") AS "arrival_date_week_number",
  count(*) - count("arrival_date_day_of_month") AS "arrival_date_day_of_month",
  count(*) - count("stays_in_weekend_nights") AS "stays_in_weekend_nights",
  count(*) - count("stays_in_week_nights") AS "stays_in_week_nights",
  count(*) - count("adults") AS "adults",
  count(*) - count("children") AS "children",
  count(*) - count("babies") AS "babies",
  count(*) - count("meal") AS "meal",
  count(*) - count("country") AS "country",
  count(*) - count("market_segment") AS "market_segment",
  count(*) - count("distribution_channel") AS "distribution_channel",
  count(*) - count("is_repeated_guest") AS "is_repeated_guest",
  count(*) - count("previous_cancellations") AS "previous_cancellations",
  count(*) - count("previous_bookings_not_canceled") AS "previous_bookings_not_canceled",
  count(*) - count("reserved_room_type") AS "reserved_room_type",
  count(*) - count("assigned_room_type") AS "assigned_room_type",
  count(*) - count("booking_changes") AS "booking_changes",
  count(*) - count("deposit_type") AS "deposit_type",
  count(*) - count("agent") AS "agent",
  count(*) - count("company") AS "company",
  count(*) - count("days_in_waiting_list") AS "days_in_waiting_list",
  count(*) - count("customer_type") AS "customer_type",
  count(*) - count("adr") AS "adr",
  count(*) - count("required_car_parking_spaces") AS "required_car_parking_spaces",
  count(*) - count("total_of_special_requests") AS "total_of_special_requests",
  count(*) - count("reservation_status") AS "reservation_status",
  count(*) - count("reservation_status_date") AS "reservation_status_date"
  FROM reservations) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
