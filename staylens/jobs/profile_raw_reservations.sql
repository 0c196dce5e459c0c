-- The raw bookings' profile in long form: shape, NULL ratios, duplicate counts
-- and box-plot statistics.
WITH values_long AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT
    CAST("is_canceled" AS DOUBLE) AS "is_canceled",
    CAST("lead_time" AS DOUBLE) AS "lead_time",
    CAST("arrival_date_year" AS DOUBLE) AS "arrival_date_year",
    CAST("arrival_date_week_number" AS DOUBLE) AS "arrival_date_week_number",
    CAST("arrival_date_day_of_month" AS DOUBLE) AS "arrival_date_day_of_month",
    CAST("stays_in_weekend_nights" AS DOUBLE) AS "stays_in_weekend_nights",
    CAST("stays_in_week_nights" AS DOUBLE) AS "stays_in_week_nights",
    CAST("adults" AS DOUBLE) AS "adults",
    CAST("children" AS DOUBLE) AS "children",
    CAST("babies" AS DOUBLE) AS "babies",
    CAST("is_repeated_guest" AS DOUBLE) AS "is_repeated_guest",
    CAST("previous_cancellations" AS DOUBLE) AS "previous_cancellations",
    CAST("previous_bookings_not_canceled" AS DOUBLE) AS "previous_bookings_not_canceled",
    CAST("booking_changes" AS DOUBLE) AS "booking_changes",
    CAST("agent" AS DOUBLE) AS "agent",
    CAST("company" AS DOUBLE) AS "company",
    CAST("days_in_waiting_list" AS DOUBLE) AS "days_in_waiting_list",
    CAST("adr" AS DOUBLE) AS "adr",
    CAST("required_car_parking_spaces" AS DOUBLE) AS "required_car_parking_spaces",
    CAST("total_of_special_requests" AS DOUBLE) AS "total_of_special_requests"
    FROM reservations) ON COLUMNS(*) INTO NAME column_name VALUE value
  ) WHERE value IS NOT NULL AND NOT isnan(value)
),
quartiles AS (
  SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM values_long GROUP BY column_name
), fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles
), box AS (
  SELECT f.column_name, f.n, f.q1, f.median, f.q3,
    least(min(v.value) FILTER (WHERE v.value >= f.lo), f.q1) AS whisker_low,
    greatest(max(v.value) FILTER (WHERE v.value <= f.hi), f.q3) AS whisker_high,
    count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS n_outliers
  FROM fences f JOIN values_long v USING (column_name)
  GROUP BY f.column_name, f.n, f.q1, f.median, f.q3
),
names(column_name, pos) AS (VALUES ('is_canceled', 0), ('lead_time', 1), ('arrival_date_year', 2), ('arrival_date_week_number', 3), ('arrival_date_day_of_month', 4), ('stays_in_weekend_nights', 5), ('stays_in_week_nights', 6), ('adults', 7), ('children', 8), ('babies', 9), ('is_repeated_guest', 10), ('previous_cancellations', 11), ('previous_bookings_not_canceled', 12), ('booking_changes', 13), ('agent', 14), ('company', 15), ('days_in_waiting_list', 16), ('adr', 17), ('required_car_parking_spaces', 18), ('total_of_special_requests', 19)),
box_all AS (
  SELECT names.column_name, coalesce(box.n, 0) AS n, q1, median, q3, whisker_low, whisker_high, n_outliers
  FROM names LEFT JOIN box USING (column_name)
),
counts AS (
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
    FROM reservations) ON COLUMNS(*) INTO NAME column_name VALUE null_count
  )
)
SELECT 'shape' AS section, CAST(NULL AS VARCHAR) AS column_name, 'n_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM reservations
UNION ALL SELECT 'shape', NULL, 'n_columns', 33.0
UNION ALL SELECT 'nulls', column_name, 'null_ratio', CAST(null_count AS DOUBLE) / (SELECT count(*) FROM reservations) FROM counts WHERE null_count > 0
UNION ALL SELECT 'duplicates', NULL, 'n_rows', CAST(count(*) AS DOUBLE) FROM reservations
UNION ALL SELECT 'duplicates', NULL, 'n_distinct_keys', CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT index FROM reservations)
UNION ALL SELECT 'duplicates', NULL, 'n_distinct_rows', CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT * FROM reservations)
UNION ALL SELECT 'box', column_name, 'n', CAST(n AS DOUBLE) FROM box_all
UNION ALL SELECT 'box', column_name, 'q1', CAST(q1 AS DOUBLE) FROM box_all WHERE n > 0
UNION ALL SELECT 'box', column_name, 'median', CAST(median AS DOUBLE) FROM box_all WHERE n > 0
UNION ALL SELECT 'box', column_name, 'q3', CAST(q3 AS DOUBLE) FROM box_all WHERE n > 0
UNION ALL SELECT 'box', column_name, 'whisker_low', CAST(whisker_low AS DOUBLE) FROM box_all WHERE n > 0
UNION ALL SELECT 'box', column_name, 'whisker_high', CAST(whisker_high AS DOUBLE) FROM box_all WHERE n > 0
UNION ALL SELECT 'box', column_name, 'n_outliers', CAST(n_outliers AS DOUBLE) FROM box_all WHERE n > 0
