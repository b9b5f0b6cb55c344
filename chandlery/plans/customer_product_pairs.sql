-- Distinct customer-product interactions.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
sold AS (
  SELECT l.order_id, o.customer_id, p.id AS product_id, p.name AS product_name, l.quantity
  FROM l JOIN o ON o.id = l.order_id
  JOIN product_variants v ON v.id = l.product_variant_id
  JOIN products p ON p.id = v.product_id
  JOIN categories c ON c.id = p.category_id
), pairs AS (
  SELECT customer_id, product_id, product_name, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units
  FROM sold GROUP BY 1, 2, 3
), counts AS (
  SELECT product_id, product_name, count(*) AS buyers,
         count(*) / (SELECT count(DISTINCT customer_id) FROM pairs) AS buyer_share
  FROM pairs GROUP BY 1, 2
), sim AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_buyers,
         count(*) / sqrt(any_value(ca.buyers) * any_value(cb.buyers)) AS similarity
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
  GROUP BY 1, 2
)
SELECT * FROM pairs
