-- Units returned against units sold per category.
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
), ri AS (SELECT DISTINCT * FROM return_items WHERE lower(trim(status, E' \t\n\r')) <> 'rejected'),
back AS (
  SELECT s.category_id, sum(ri.quantity) AS u, count(DISTINCT ri.return_id) AS r
  FROM ri JOIN sold s ON s.line_id = ri.order_item_id GROUP BY 1
), su AS (SELECT category_id, category_name, CAST(sum(quantity) AS BIGINT) AS units_sold FROM sold GROUP BY 1, 2)
SELECT su.category_id, category_name, units_sold, CAST(coalesce(u, 0) AS DECIMAL(38,4)) AS units_returned,
       CAST(coalesce(u, 0) AS DOUBLE) / units_sold AS return_rate, coalesce(r, 0) AS returns
FROM su LEFT JOIN back USING (category_id)
