-- Revenue, order count, rounded average ticket and distinct categories per buying customer.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
sold AS (
  SELECT o.customer_id, c.id AS category_id
  FROM l JOIN o ON o.id = l.order_id
  JOIN product_variants v ON v.id = l.product_variant_id
  JOIN products p ON p.id = v.product_id
  JOIN categories c ON c.id = p.category_id
), spend AS (
  SELECT customer_id, CAST(sum(total) AS DECIMAL(38,4)) AS revenue, count(*) AS frequency
  FROM o GROUP BY customer_id
), breadth AS (
  SELECT customer_id, count(DISTINCT category_id) AS category_diversity FROM sold GROUP BY customer_id
)
SELECT s.customer_id, s.revenue, s.frequency,
       CAST(((2 * CAST(s.revenue * 10000 AS HUGEINT) + 100 * s.frequency) // (200 * s.frequency)) AS DECIMAL(38,2)) / 100 AS avg_ticket,
       b.category_diversity
FROM spend s JOIN breadth b USING (customer_id)
