-- Orders whose header amounts disagree with each other or with the sum of their lines.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT order_id, CAST(sum(line_total) AS DECIMAL(38,4)) AS lines_total FROM l GROUP BY 1),
j AS (
  SELECT o.id AS order_id, subtotal, discount_amount, total, lines_total,
         total <> subtotal - discount_amount AS tb,
         coalesce(lines_total <> subtotal, false) AS sb
  FROM o LEFT JOIN s ON s.order_id = o.id
)
SELECT order_id, subtotal, discount_amount, total, lines_total,
       CASE WHEN tb AND sb THEN 'both' WHEN tb THEN 'total' ELSE 'subtotal' END AS issue
FROM j WHERE tb OR sb
