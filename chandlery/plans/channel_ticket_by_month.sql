-- Orders, revenue and rounded average ticket per month and normalised channel.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), m AS (
  SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, lower(trim(channel, E' \t\n\r')) AS channel,
         count(*) AS orders, CAST(sum(total) AS DECIMAL(38,4)) AS revenue
  FROM o GROUP BY 1, 2
)
SELECT *, CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * orders) // (200 * orders)) AS DECIMAL(38,2)) / 100 AS avg_ticket FROM m
