-- Distinct booking keys, a NULL key counting as one.
SELECT count(*) AS n_distinct_keys FROM (SELECT DISTINCT index FROM reservations)
