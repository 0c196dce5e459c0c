-- Distinct whole rows; NULL equals NULL and NaN equals NaN.
SELECT count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM reservations)
