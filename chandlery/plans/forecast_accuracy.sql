-- MAE and horizon totals of the moving-average backtest per product name.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
sold AS (
  SELECT l.id AS line_id, l.order_id, o.customer_id, o.placed_at, l.product_variant_id, p.id AS product_id,
         p.name AS product_name, c.id AS category_id, l.quantity
  FROM l JOIN o ON o.id = l.order_id
  JOIN product_variants v ON v.id = l.product_variant_id
  JOIN products p ON p.id = v.product_id
  JOIN categories c ON c.id = p.category_id
), ser AS (
  SELECT product_name, CAST(date_trunc('month', placed_at) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM sold WHERE placed_at < TIMESTAMP '2026-04-01 00:00:00' GROUP BY 1, 2
), span AS (SELECT product_name, min(month) AS f, greatest(max(month), DATE '2026-03-01') AS t FROM ser GROUP BY 1),
grid AS (SELECT product_name, CAST(unnest(generate_series(f, t, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
filled AS (SELECT g.product_name, g.month, coalesce(ser.quantity, 0) AS quantity FROM grid g LEFT JOIN ser USING (product_name, month)),
w AS (
  SELECT *, CASE WHEN count(quantity) OVER win = 3 THEN avg(quantity) OVER win END AS forecast FROM filled
  WINDOW win AS (PARTITION BY product_name ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), bt AS (
  SELECT product_name, month, forecast, quantity AS actual, abs(forecast - quantity) AS abs_error FROM w
  WHERE month IN (DATE '2026-01-01', DATE '2026-02-01', DATE '2026-03-01')
)
SELECT product_name, count(*) AS test_months, count(forecast) AS scored_months, avg(abs_error) AS mae,
       CAST(round_even(sum(forecast), 0) AS BIGINT) AS forecast_total,
       CAST(coalesce(sum(actual) FILTER (WHERE forecast IS NOT NULL), 0) AS BIGINT) AS actual_total
FROM bt GROUP BY 1
