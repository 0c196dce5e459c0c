-- Rows and columns of the raw bookings.
SELECT count(*) AS n_rows, CAST(33 AS INTEGER) AS n_columns FROM reservations
