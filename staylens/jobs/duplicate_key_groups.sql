-- Keys on two or more rows, with their row and distinct-row counts.
WITH rows_counted AS (SELECT *, count(*) AS n FROM reservations GROUP BY ALL)
SELECT index, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM rows_counted GROUP BY index HAVING sum(n) >= 2
