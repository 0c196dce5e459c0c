-- Bookings, cancellations and cancellation percentage per hotel (as stored) and arrival year.
SELECT hotel, arrival_date_year AS anio, count(index) AS reservas, CAST(sum(is_canceled) AS BIGINT) AS cancelaciones,
  CASE WHEN isnan(CAST(sum(is_canceled) AS DOUBLE) / NULLIF(count(index), 0) * 100) THEN CAST('NaN' AS DOUBLE)
    ELSE CAST(round(CAST(CAST(CAST(sum(is_canceled) AS DOUBLE) / NULLIF(count(index), 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) END
    AS porcentaje_cancelaciones
FROM reservations
GROUP BY hotel, arrival_date_year
ORDER BY hotel ASC NULLS FIRST, anio ASC NULLS FIRST
