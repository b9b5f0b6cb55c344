-- Order value distribution per channel and overall.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), oo AS (
  SELECT lower(trim(channel, E' \t\n\r')) AS channel, CAST(total AS DOUBLE) AS t FROM o
  UNION ALL SELECT 'all', CAST(total AS DOUBLE) FROM o
)
SELECT channel, count(t) AS orders, avg(t) AS mean_total, stddev_samp(t) AS stddev_total,
       quantile_cont(t, 0.5) AS median_total, quantile_cont(t, 0.95) AS p95_total, quantile_cont(t, 0.99) AS p99_total,
       min(t) AS min_total, max(t) AS max_total
FROM oo GROUP BY channel
