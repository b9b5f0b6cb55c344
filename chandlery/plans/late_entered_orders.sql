-- Entry delays per month of placement.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), d AS (
  SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month,
         epoch_us(created_at) - epoch_us(placed_at) AS us FROM o
)
SELECT month, count(*) AS orders, count(*) FILTER (WHERE us > CAST(86400000000 AS BIGINT)) AS late_orders,
       max(us) / 3600000000.0 AS max_delay_hours, count(*) FILTER (WHERE us < 0) AS rows_before_placed
FROM d GROUP BY 1
