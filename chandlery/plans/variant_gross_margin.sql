-- Revenue, cost at current cost price and gross margin per sold variant.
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
), per AS (
  SELECT product_variant_id, product_name, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
  FROM sold GROUP BY 1, 2
), m AS (
  SELECT per.*, CAST(units * v.cost_price AS DECIMAL(38,4)) AS cost FROM per
  LEFT JOIN product_variants v ON v.id = per.product_variant_id
)
SELECT product_variant_id, product_name, units, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM m
