-- Mean and quartiles of lead time per market segment and channel, with the share of cancellations.
SELECT market_segment, distribution_channel, count(lead_time) AS n, avg(lead_time) AS mean_lead_time,
  quantile_cont(CAST(lead_time AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(lead_time AS DOUBLE), 0.5) AS median,
  quantile_cont(CAST(lead_time AS DOUBLE), 0.75) AS q3,
  CASE WHEN count(index) > 0 THEN round(CAST(sum(is_canceled) AS DOUBLE) / count(index) * 100, 2) END AS porcentaje_cancelaciones
FROM reservations GROUP BY market_segment, distribution_channel
