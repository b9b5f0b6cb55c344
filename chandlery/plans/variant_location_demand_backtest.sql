-- Moving-average backtest per variant and store location.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
ser AS (
  SELECT l.product_variant_id, o.location_id, CAST(date_trunc('month', o.placed_at) AS DATE) AS month,
         CAST(sum(l.quantity) AS BIGINT) AS quantity
  FROM l JOIN o ON o.id = l.order_id WHERE o.placed_at < TIMESTAMP '2026-04-01 00:00:00' GROUP BY 1, 2, 3
), span AS (SELECT product_variant_id, location_id, min(month) AS f FROM ser GROUP BY 1, 2),
grid AS (
  SELECT product_variant_id, location_id, CAST(unnest(generate_series(f, DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM span
), filled AS (
  SELECT g.*, coalesce(ser.quantity, 0) AS quantity FROM grid g LEFT JOIN ser USING (product_variant_id, location_id, month)
), w AS (
  SELECT *, CASE WHEN count(quantity) OVER win = 3 THEN avg(quantity) OVER win END AS forecast FROM filled
  WINDOW win AS (PARTITION BY product_variant_id, location_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT product_variant_id, location_id, month, forecast, quantity AS actual, abs(forecast - quantity) AS abs_error
FROM w WHERE month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01')
