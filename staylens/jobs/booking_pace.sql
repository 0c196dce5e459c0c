-- Bookings made, and still held, at set days before arrival, per hotel and arrival month.
WITH prepared AS (
  SELECT index, hotel, is_canceled, lead_time, arrival_date_year, arrival_date_week_number,
    arrival_date_day_of_month, stays_in_weekend_nights, stays_in_week_nights, adults,
    coalesce(CASE WHEN children > -2147483649 AND children < 2147483648 AND NOT isnan(children) THEN CAST(trunc(children) AS INTEGER) END, 0) AS children, babies, meal, coalesce(country, 'No Ubicado') AS country,
    market_segment, distribution_channel, is_repeated_guest, previous_cancellations,
    previous_bookings_not_canceled, reserved_room_type, assigned_room_type, booking_changes, deposit_type,
    CASE WHEN agent > -2147483649 AND agent < 2147483648 AND NOT isnan(agent) THEN CAST(trunc(agent) AS INTEGER) END AS agent, CASE WHEN company > -2147483649 AND company < 2147483648 AND NOT isnan(company) THEN CAST(trunc(company) AS INTEGER) END AS company, days_in_waiting_list, customer_type, adr,
    required_car_parking_spaces, total_of_special_requests, reservation_status,
    strftime(CASE WHEN regexp_full_match(reservation_status_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime('20' || substr(reservation_status_date, 7, 2) || '-' || substr(reservation_status_date, 4, 2) || '-' || substr(reservation_status_date, 1, 2), '%Y-%m-%d') AS DATE) END, '%d/%m/%Y') AS reservation_status_date,
    CAST(adults + coalesce(CASE WHEN children > -2147483649 AND children < 2147483648 AND NOT isnan(children) THEN CAST(trunc(children) AS INTEGER) END, 0) + babies AS INTEGER) AS total_huespedes,
    CASE arrival_date_month WHEN 'January' THEN 'Enero' WHEN 'February' THEN 'Febrero' WHEN 'March' THEN 'Marzo' WHEN 'April' THEN 'Abril' WHEN 'May' THEN 'Mayo' WHEN 'June' THEN 'Junio' WHEN 'July' THEN 'Julio' WHEN 'August' THEN 'Agosto' WHEN 'September' THEN 'Septiembre' WHEN 'October' THEN 'Octubre' WHEN 'November' THEN 'Noviembre' WHEN 'December' THEN 'Diciembre' ELSE '0' END AS arrival_date_month_esp,
    CASE arrival_date_month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 ELSE 0 END AS arrival_date_month_num
  FROM reservations
),
usable AS (
  SELECT trim(hotel, ' ') AS hotel, arrival_date_year AS arrival_year, arrival_date_month_num AS arrival_month, lead_time, is_canceled,
    TRY_CAST(printf('%04d-%02d-%02d', arrival_date_year, arrival_date_month_num, arrival_date_day_of_month) AS DATE) AS arrival,
    CAST(strptime(reservation_status_date, '%d/%m/%Y') AS DATE) AS status_date
  FROM prepared
  WHERE lead_time IS NOT NULL AND (is_canceled = 0 OR (is_canceled = 1 AND reservation_status_date IS NOT NULL))
), days(days_before) AS (VALUES (0), (7), (14), (30), (60), (90), (180), (365))
SELECT hotel, arrival_year, arrival_month, days_before, count(*) FILTER (WHERE lead_time >= days_before) AS booked,
  count(*) FILTER (WHERE lead_time >= days_before AND (is_canceled = 0 OR status_date > arrival - days_before)) AS on_books
FROM usable CROSS JOIN days WHERE arrival IS NOT NULL
GROUP BY hotel, arrival_year, arrival_month, days_before
