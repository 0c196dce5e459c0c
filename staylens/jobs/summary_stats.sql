-- Count, mean, sample stddev, min and max (as text) of every raw column.
SELECT 'index' AS column_name, count("index") AS n, avg(CAST("index" AS DOUBLE)) AS mean, stddev_samp(CAST("index" AS DOUBLE)) AS stddev, CAST(min("index") AS VARCHAR) AS min, CAST(max("index") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'hotel' AS column_name, count("hotel") AS n, avg(TRY_CAST("hotel" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("hotel" AS DOUBLE)) AS stddev, min("hotel") AS min, max("hotel") AS max FROM reservations
UNION ALL
SELECT 'is_canceled' AS column_name, count("is_canceled") AS n, avg(CAST("is_canceled" AS DOUBLE)) AS mean, stddev_samp(CAST("is_canceled" AS DOUBLE)) AS stddev, CAST(min("is_canceled") AS VARCHAR) AS min, CAST(max("is_canceled") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'lead_time' AS column_name, count("lead_time") AS n, avg(CAST("lead_time" AS DOUBLE)) AS mean, stddev_samp(CAST("lead_time" AS DOUBLE)) AS stddev, CAST(min("lead_time") AS VARCHAR) AS min, CAST(max("lead_time") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'arrival_date_year' AS column_name, count("arrival_date_year") AS n, avg(CAST("arrival_date_year" AS DOUBLE)) AS mean, stddev_samp(CAST("arrival_date_year" AS DOUBLE)) AS stddev, CAST(min("arrival_date_year") AS VARCHAR) AS min, CAST(max("arrival_date_year") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'arrival_date_month' AS column_name, count("arrival_date_month") AS n, avg(TRY_CAST("arrival_date_month" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("arrival_date_month" AS DOUBLE)) AS stddev, min("arrival_date_month") AS min, max("arrival_date_month") AS max FROM reservations
UNION ALL
SELECT 'arrival_date_week_number' AS column_name, count("arrival_date_week_number") AS n, avg(CAST("arrival_date_week_number" AS DOUBLE)) AS mean, stddev_samp(CAST("arrival_date_week_number" AS DOUBLE)) AS stddev, CAST(min("arrival_date_week_number") AS VARCHAR) AS min, CAST(max("arrival_date_week_number") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'arrival_date_day_of_month' AS column_name, count("arrival_date_day_of_month") AS n, avg(CAST("arrival_date_day_of_month" AS DOUBLE)) AS mean, stddev_samp(CAST("arrival_date_day_of_month" AS DOUBLE)) AS stddev, CAST(min("arrival_date_day_of_month") AS VARCHAR) AS min, CAST(max("arrival_date_day_of_month") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'stays_in_weekend_nights' AS column_name, count("stays_in_weekend_nights") AS n, avg(CAST("stays_in_weekend_nights" AS DOUBLE)) AS mean, stddev_samp(CAST("stays_in_weekend_nights" AS DOUBLE)) AS stddev, CAST(min("stays_in_weekend_nights") AS VARCHAR) AS min, CAST(max("stays_in_weekend_nights") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'stays_in_week_nights' AS column_name, count("stays_in_week_nights") AS n, avg(CAST("stays_in_week_nights" AS DOUBLE)) AS mean, stddev_samp(CAST("stays_in_week_nights" AS DOUBLE)) AS stddev, CAST(min("stays_in_week_nights") AS VARCHAR) AS min, CAST(max("stays_in_week_nights") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'adults' AS column_name, count("adults") AS n, avg(CAST("adults" AS DOUBLE)) AS mean, stddev_samp(CAST("adults" AS DOUBLE)) AS stddev, CAST(min("adults") AS VARCHAR) AS min, CAST(max("adults") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'children' AS column_name, count("children") AS n, avg(CAST("children" AS DOUBLE)) AS mean, stddev_samp(CAST("children" AS DOUBLE)) AS stddev, CASE WHEN isnan(min("children")) THEN 'NaN' ELSE CAST(min("children") AS VARCHAR) END AS min, CASE WHEN isnan(max("children")) THEN 'NaN' ELSE CAST(max("children") AS VARCHAR) END AS max FROM reservations
UNION ALL
SELECT 'babies' AS column_name, count("babies") AS n, avg(CAST("babies" AS DOUBLE)) AS mean, stddev_samp(CAST("babies" AS DOUBLE)) AS stddev, CAST(min("babies") AS VARCHAR) AS min, CAST(max("babies") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'meal' AS column_name, count("meal") AS n, avg(TRY_CAST("meal" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("meal" AS DOUBLE)) AS stddev, min("meal") AS min, max("meal") AS max FROM reservations
UNION ALL
SELECT 'country' AS column_name, count("country") AS n, avg(TRY_CAST("country" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("country" AS DOUBLE)) AS stddev, min("country") AS min, max("country") AS max FROM reservations
UNION ALL
SELECT 'market_segment' AS column_name, count("market_segment") AS n, avg(TRY_CAST("market_segment" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("market_segment" AS DOUBLE)) AS stddev, min("market_segment") AS min, max("market_segment") AS max FROM reservations
UNION ALL
SELECT 'distribution_channel' AS column_name, count("distribution_channel") AS n, avg(TRY_CAST("distribution_channel" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("distribution_channel" AS DOUBLE)) AS stddev, min("distribution_channel") AS min, max("distribution_channel") AS max FROM reservations
UNION ALL
SELECT 'is_repeated_guest' AS column_name, count("is_repeated_guest") AS n, avg(CAST("is_repeated_guest" AS DOUBLE)) AS mean, stddev_samp(CAST("is_repeated_guest" AS DOUBLE)) AS stddev, CAST(min("is_repeated_guest") AS VARCHAR) AS min, CAST(max("is_repeated_guest") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'previous_cancellations' AS column_name, count("previous_cancellations") AS n, avg(CAST("previous_cancellations" AS DOUBLE)) AS mean, stddev_samp(CAST("previous_cancellations" AS DOUBLE)) AS stddev, CAST(min("previous_cancellations") AS VARCHAR) AS min, CAST(max("previous_cancellations") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'previous_bookings_not_canceled' AS column_name, count("previous_bookings_not_canceled") AS n, avg(CAST("previous_bookings_not_canceled" AS DOUBLE)) AS mean, stddev_samp(CAST("previous_bookings_not_canceled" AS DOUBLE)) AS stddev, CAST(min("previous_bookings_not_canceled") AS VARCHAR) AS min, CAST(max("previous_bookings_not_canceled") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'reserved_room_type' AS column_name, count("reserved_room_type") AS n, avg(TRY_CAST("reserved_room_type" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("reserved_room_type" AS DOUBLE)) AS stddev, min("reserved_room_type") AS min, max("reserved_room_type") AS max FROM reservations
UNION ALL
SELECT 'assigned_room_type' AS column_name, count("assigned_room_type") AS n, avg(TRY_CAST("assigned_room_type" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("assigned_room_type" AS DOUBLE)) AS stddev, min("assigned_room_type") AS min, max("assigned_room_type") AS max FROM reservations
UNION ALL
SELECT 'booking_changes' AS column_name, count("booking_changes") AS n, avg(CAST("booking_changes" AS DOUBLE)) AS mean, stddev_samp(CAST("booking_changes" AS DOUBLE)) AS stddev, CAST(min("booking_changes") AS VARCHAR) AS min, CAST(max("booking_changes") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'deposit_type' AS column_name, count("deposit_type") AS n, avg(TRY_CAST("deposit_type" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("deposit_type" AS DOUBLE)) AS stddev, min("deposit_type") AS min, max("deposit_type") AS max FROM reservations
UNION ALL
SELECT 'agent' AS column_name, count("agent") AS n, avg(CAST("agent" AS DOUBLE)) AS mean, stddev_samp(CAST("agent" AS DOUBLE)) AS stddev, CASE WHEN isnan(min("agent")) THEN 'NaN' ELSE CAST(min("agent") AS VARCHAR) END AS min, CASE WHEN isnan(max("agent")) THEN 'NaN' ELSE CAST(max("agent") AS VARCHAR) END AS max FROM reservations
UNION ALL
SELECT 'company' AS column_name, count("company") AS n, avg(CAST("company" AS DOUBLE)) AS mean, stddev_samp(CAST("company" AS DOUBLE)) AS stddev, CASE WHEN isnan(min("company")) THEN 'NaN' ELSE CAST(min("company") AS VARCHAR) END AS min, CASE WHEN isnan(max("company")) THEN 'NaN' ELSE CAST(max("company") AS VARCHAR) END AS max FROM reservations
UNION ALL
SELECT 'days_in_waiting_list' AS column_name, count("days_in_waiting_list") AS n, avg(CAST("days_in_waiting_list" AS DOUBLE)) AS mean, stddev_samp(CAST("days_in_waiting_list" AS DOUBLE)) AS stddev, CAST(min("days_in_waiting_list") AS VARCHAR) AS min, CAST(max("days_in_waiting_list") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'customer_type' AS column_name, count("customer_type") AS n, avg(TRY_CAST("customer_type" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("customer_type" AS DOUBLE)) AS stddev, min("customer_type") AS min, max("customer_type") AS max FROM reservations
UNION ALL
SELECT 'adr' AS column_name, count("adr") AS n, avg(CAST("adr" AS DOUBLE)) AS mean, stddev_samp(CAST("adr" AS DOUBLE)) AS stddev, CASE WHEN isnan(min("adr")) THEN 'NaN' ELSE CAST(min("adr") AS VARCHAR) END AS min, CASE WHEN isnan(max("adr")) THEN 'NaN' ELSE CAST(max("adr") AS VARCHAR) END AS max FROM reservations
UNION ALL
SELECT 'required_car_parking_spaces' AS column_name, count("required_car_parking_spaces") AS n, avg(CAST("required_car_parking_spaces" AS DOUBLE)) AS mean, stddev_samp(CAST("required_car_parking_spaces" AS DOUBLE)) AS stddev, CAST(min("required_car_parking_spaces") AS VARCHAR) AS min, CAST(max("required_car_parking_spaces") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'total_of_special_requests' AS column_name, count("total_of_special_requests") AS n, avg(CAST("total_of_special_requests" AS DOUBLE)) AS mean, stddev_samp(CAST("total_of_special_requests" AS DOUBLE)) AS stddev, CAST(min("total_of_special_requests") AS VARCHAR) AS min, CAST(max("total_of_special_requests") AS VARCHAR) AS max FROM reservations
UNION ALL
SELECT 'reservation_status' AS column_name, count("reservation_status") AS n, avg(TRY_CAST("reservation_status" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("reservation_status" AS DOUBLE)) AS stddev, min("reservation_status") AS min, max("reservation_status") AS max FROM reservations
UNION ALL
SELECT 'reservation_status_date' AS column_name, count("reservation_status_date") AS n, avg(TRY_CAST("reservation_status_date" AS DOUBLE)) AS mean, stddev_samp(TRY_CAST("reservation_status_date" AS DOUBLE)) AS stddev, min("reservation_status_date") AS min, max("reservation_status_date") AS max FROM reservations
