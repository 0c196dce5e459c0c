-- Bookings with both room types known, how many were assigned another room than
-- reserved, and that share as a percentage, per reserved room type and year.
WITH known AS (
  SELECT reserved_room_type, arrival_date_year, CAST(assigned_room_type <> reserved_room_type AS INTEGER) AS changed
  FROM reservations WHERE reserved_room_type IS NOT NULL AND assigned_room_type IS NOT NULL
)
SELECT reserved_room_type AS tipo_habitacion, arrival_date_year AS anio, count(*) AS reservas,
  CAST(sum(changed) AS BIGINT) AS cambios,
  CAST(round(CAST(CAST(CAST(sum(changed) AS DOUBLE) / count(*) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS porcentaje_cambios
FROM known
GROUP BY reserved_room_type, arrival_date_year
ORDER BY anio ASC NULLS FIRST, tipo_habitacion ASC NULLS FIRST
