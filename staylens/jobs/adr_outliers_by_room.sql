-- Bookings whose daily rate lies beyond the box-plot fences of their reserved room type and arrival year.
WITH rates AS (SELECT index, reserved_room_type, arrival_date_year, adr FROM reservations WHERE adr IS NOT NULL AND NOT isnan(adr)),
quartiles AS (
  SELECT reserved_room_type, arrival_date_year, quantile_cont(adr, 0.25) AS q1, quantile_cont(adr, 0.75) AS q3
  FROM rates GROUP BY reserved_room_type, arrival_date_year
), fences AS (
  SELECT reserved_room_type, arrival_date_year, round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
  FROM quartiles
)
SELECT r.*, lower_fence, upper_fence
FROM rates r JOIN fences f ON r.reserved_room_type IS NOT DISTINCT FROM f.reserved_room_type
  AND r.arrival_date_year IS NOT DISTINCT FROM f.arrival_date_year
WHERE adr < lower_fence OR adr > upper_fence
