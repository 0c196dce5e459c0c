-- The monthly cancellation report over the bookings after the change feed.
WITH valid AS (SELECT DISTINCT * FROM reservation_changes WHERE lower(trim(op)) IN ('update', 'delete')),
compacted AS (
  SELECT index, bool_or(lower(trim(op)) = 'delete') AS deleted,
    (max(struct_pack(t := changed_at, id := change_id, v := is_canceled)) FILTER (WHERE is_canceled IS NOT NULL)).v AS is_canceled,
    (max(struct_pack(t := changed_at, id := change_id, v := reservation_status)) FILTER (WHERE reservation_status IS NOT NULL)).v AS reservation_status,
    (max(struct_pack(t := changed_at, id := change_id, v := reservation_status_date)) FILTER (WHERE reservation_status_date IS NOT NULL)).v AS reservation_status_date,
    (max(struct_pack(t := changed_at, id := change_id, v := adr)) FILTER (WHERE adr IS NOT NULL)).v AS adr,
    (max(struct_pack(t := changed_at, id := change_id, v := assigned_room_type)) FILTER (WHERE assigned_room_type IS NOT NULL)).v AS assigned_room_type,
    CAST(max(changed_at) AS TIMESTAMP) AS last_changed_at,
    count(DISTINCT change_id) AS n_changes
  FROM valid GROUP BY index
),
merged AS (
  SELECT r.index, r.hotel, coalesce(c.is_canceled, r.is_canceled) AS is_canceled, r.lead_time, r.arrival_date_year,
    r.arrival_date_month, r.arrival_date_week_number, r.arrival_date_day_of_month, r.stays_in_weekend_nights,
    r.stays_in_week_nights, r.adults, r.children, r.babies, r.meal, r.country, r.market_segment,
    r.distribution_channel, r.is_repeated_guest, r.previous_cancellations, r.previous_bookings_not_canceled,
    r.reserved_room_type, coalesce(c.assigned_room_type, r.assigned_room_type) AS assigned_room_type,
    r.booking_changes, r.deposit_type, r.agent, r.company, r.days_in_waiting_list, r.customer_type,
    coalesce(c.adr, r.adr) AS adr, r.required_car_parking_spaces, r.total_of_special_requests,
    coalesce(c.reservation_status, r.reservation_status) AS reservation_status,
    coalesce(c.reservation_status_date, r.reservation_status_date) AS reservation_status_date
  FROM reservations r LEFT JOIN compacted c ON r.index = c.index
  WHERE NOT coalesce(c.deleted, false)
),
prepared AS (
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
  FROM merged
),
report AS (SELECT arrival_date_year AS anio, arrival_date_month_esp AS mes,
  count(index) AS reservas, CAST(sum(is_canceled) AS BIGINT) AS cancelaciones,
  CASE WHEN isnan(CAST(sum(is_canceled) AS DOUBLE) / NULLIF(count(index), 0) * 100) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(CAST(CAST(CAST(sum(is_canceled) AS DOUBLE) / NULLIF(count(index), 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS porcentaje_cancelaciones,
  arrival_date_month_num AS mes_num
FROM prepared GROUP BY arrival_date_year, arrival_date_month_esp, arrival_date_month_num)
SELECT anio, mes, reservas, cancelaciones, porcentaje_cancelaciones FROM report
ORDER BY anio ASC NULLS FIRST, CAST(mes_num AS VARCHAR) DESC
