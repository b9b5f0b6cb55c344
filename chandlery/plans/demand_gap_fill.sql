-- Monthly series per name with zero months between its first and last sale.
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
  FROM sold GROUP BY 1, 2
), span AS (SELECT product_name, min(month) AS f, max(month) AS t FROM ser GROUP BY 1),
grid AS (SELECT product_name, CAST(unnest(generate_series(f, t, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT g.product_name, g.month, coalesce(ser.quantity, 0) AS quantity, ser.quantity IS NULL AS filled
FROM grid g LEFT JOIN ser USING (product_name, month)
