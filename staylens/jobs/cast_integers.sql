-- children, agent and company truncated toward zero into INT; NaN, infinities and
-- out-of-range values give NULL.
SELECT index, CASE WHEN children > -2147483649 AND children < 2147483648 AND NOT isnan(children) THEN CAST(trunc(children) AS INTEGER) END AS children, CASE WHEN agent > -2147483649 AND agent < 2147483648 AND NOT isnan(agent) THEN CAST(trunc(agent) AS INTEGER) END AS agent, CASE WHEN company > -2147483649 AND company < 2147483648 AND NOT isnan(company) THEN CAST(trunc(company) AS INTEGER) END AS company
FROM reservations
