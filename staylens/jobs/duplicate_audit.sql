-- Rows beside distinct keys and distinct rows.
SELECT (SELECT count(*) FROM reservations) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT index FROM reservations)) AS n_distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations)) AS n_distinct_rows
