-- Products whose exact name is shared by other ids, with each id's sales.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
shared AS (SELECT id AS product_id, name AS product_name, count(*) OVER (PARTITION BY name) AS ids_with_name FROM products),
s AS (
  SELECT v.product_id, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units, min(o.placed_at) AS first_sale,
         max(o.placed_at) AS last_sale
  FROM l JOIN product_variants v ON v.id = l.product_variant_id JOIN o ON o.id = l.order_id GROUP BY 1
)
SELECT product_name, shared.product_id, ids_with_name, coalesce(lines, 0) AS lines, coalesce(units, 0) AS units,
       first_sale, last_sale
FROM shared LEFT JOIN s USING (product_id) WHERE ids_with_name > 1
