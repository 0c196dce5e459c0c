-- Every usable INT and DOUBLE value of the raw bookings, in long form.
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
)
SELECT column_name, value FROM values_long
