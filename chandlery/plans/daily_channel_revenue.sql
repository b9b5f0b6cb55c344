-- Orders and revenue per calendar date and channel, zero rows on days without sales.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), oo AS (SELECT lower(trim(channel, E' \t\n\r')) AS channel, CAST(placed_at AS DATE) AS date, total FROM o),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM oo),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
ch AS (SELECT DISTINCT channel FROM oo),
daily AS (SELECT date, channel, count(*) AS orders, sum(total) AS revenue FROM oo GROUP BY 1, 2)
SELECT cal.date, ch.channel, coalesce(d.orders, 0) AS orders, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM cal CROSS JOIN ch LEFT JOIN daily d ON d.date = cal.date AND d.channel = ch.channel
