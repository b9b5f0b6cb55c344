-- Orders, lines, units and line revenue per month and category.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
sold AS (
  SELECT l.id AS line_id, l.order_id, o.customer_id, lower(trim(o.channel, E' \t\n\r')) AS channel,
         o.status, o.placed_at, l.product_variant_id, p.id AS product_id, p.name AS product_name,
         c.id AS category_id, c.name AS category_name, l.quantity, l.unit_price, l.line_total
  FROM l JOIN o ON o.id = l.order_id
  JOIN product_variants v ON v.id = l.product_variant_id
  JOIN products p ON p.id = v.product_id
  JOIN categories c ON c.id = p.category_id
)
SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, category_id, category_name,
       count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS line_revenue
FROM sold GROUP BY 1, 2, 3
