-- The first two rows of each report in its own order.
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
canc AS (SELECT arrival_date_year AS anio, arrival_date_month_esp AS mes,
  count(index) AS reservas, CAST(sum(is_canceled) AS BIGINT) AS cancelaciones,
  CASE WHEN isnan(CAST(sum(is_canceled) AS DOUBLE) / NULLIF(count(index), 0) * 100) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(CAST(CAST(CAST(sum(is_canceled) AS DOUBLE) / NULLIF(count(index), 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS porcentaje_cancelaciones,
  arrival_date_month_num AS mes_num
FROM prepared GROUP BY arrival_date_year, arrival_date_month_esp, arrival_date_month_num),
wait AS (SELECT reserved_room_type AS tipo_habitacion,
  CASE WHEN isnan(avg(days_in_waiting_list)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(CAST(CAST(avg(days_in_waiting_list) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS promedio_dias_espera,
  CASE WHEN isnan(avg(total_huespedes)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(CAST(CAST(avg(total_huespedes) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS total_huespedes,
  min(total_huespedes) AS minimo_huespedes, max(total_huespedes) AS maximo_huespedes
FROM prepared GROUP BY reserved_room_type),
rate AS (SELECT reserved_room_type AS tipo_habitacion, arrival_date_year AS anio,
  CASE WHEN isnan(avg(adr)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(round(CAST(CAST(avg(adr) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS promedio_tarifa_diaria
FROM prepared WHERE is_canceled = 0 AND (adr >= 0 OR isnan(adr))
GROUP BY reserved_room_type, arrival_date_year)
SELECT 'reservas_cancelacion' AS report, CAST(position AS INTEGER) AS position, anio, mes, CAST(NULL AS VARCHAR) AS tipo_habitacion
FROM (SELECT *, row_number() OVER (ORDER BY anio ASC NULLS FIRST, CAST(mes_num AS VARCHAR) DESC) AS position FROM canc)
WHERE position <= 2
UNION ALL
SELECT 'dias_espera', CAST(position AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), tipo_habitacion
FROM (SELECT *, row_number() OVER (ORDER BY promedio_dias_espera DESC NULLS LAST, tipo_habitacion ASC NULLS FIRST) AS position FROM wait)
WHERE position <= 2
UNION ALL
SELECT 'tarifa_diaria', CAST(position AS INTEGER), anio, CAST(NULL AS VARCHAR), tipo_habitacion
FROM (SELECT *, row_number() OVER (ORDER BY anio ASC NULLS FIRST, isnan(promedio_tarifa_diaria) DESC, promedio_tarifa_diaria DESC, tipo_habitacion ASC NULLS FIRST) AS position FROM rate)
WHERE position <= 2
