-- The five raw bookings with the smallest keys.
SELECT * FROM reservations ORDER BY index ASC NULLS LAST LIMIT 5
