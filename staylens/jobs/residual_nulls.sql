-- NULL shares after INT casts, the dd/MM/yyyy date rewrite and the fills.
WITH cleaned AS (
  SELECT
    "index",
    "hotel",
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    coalesce(CASE WHEN children > -2147483649 AND children < 2147483648 AND NOT isnan(children) THEN CAST(trunc(children) AS INTEGER) END, 0) AS children,
    "babies",
    "meal",
    coalesce(country, 'No Ubicado') AS country,
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "reserved_room_type",
    "assigned_room_type",
    "booking_changes",
    "deposit_type",
    CASE WHEN agent > -2147483649 AND agent < 2147483648 AND NOT isnan(agent) THEN CAST(trunc(agent) AS INTEGER) END AS agent,
    CASE WHEN company > -2147483649 AND company < 2147483648 AND NOT isnan(company) THEN CAST(trunc(company) AS INTEGER) END AS company,
    "days_in_waiting_list",
    "customer_type",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
    "reservation_status",
    strftime(CASE WHEN regexp_full_match(reservation_status_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime('20' || substr(reservation_status_date, 7, 2) || '-' || substr(reservation_status_date, 4, 2) || '-' || substr(reservation_status_date, 1, 2), '%Y-%m-%d') AS DATE) END, '%d/%m/%Y') AS reservation_status_date
  FROM reservations
), counts AS (
  SELECT column_name, null_count FROM (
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
    FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE null_count
  )
)
SELECT column_name, CAST(null_count AS DOUBLE) / (SELECT count(*) FROM cleaned) AS null_ratio
FROM counts WHERE null_count > 0
