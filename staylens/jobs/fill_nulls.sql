-- NULL country becomes 'No Ubicado' and NULL children 0.0; NaN and texts stay.
SELECT index, coalesce(country, 'No Ubicado') AS country, coalesce(children, 0.0) AS children
FROM reservations
