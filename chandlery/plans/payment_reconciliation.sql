-- Each current order's total against its approved and refunded payments.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), p AS (SELECT DISTINCT * FROM payments),
per AS (
  SELECT order_id, count(*) AS payments, sum(amount) FILTER (WHERE lower(trim(status, E' \t\n\r')) = 'approved') AS a,
         sum(amount) FILTER (WHERE lower(trim(status, E' \t\n\r')) = 'refunded') AS r
  FROM p GROUP BY 1
), j AS (
  SELECT o.id AS order_id, o.status AS order_status, o.total, coalesce(per.payments, 0) AS payments,
         CAST(coalesce(a, 0) AS DECIMAL(38,4)) AS approved_amount, CAST(coalesce(r, 0) AS DECIMAL(38,4)) AS refunded_amount
  FROM o LEFT JOIN per ON per.order_id = o.id
)
SELECT *, CAST(total - approved_amount AS DECIMAL(38,4)) AS balance,
       CASE WHEN total - approved_amount = 0 THEN 'settled' WHEN total - approved_amount > 0 THEN 'underpaid' ELSE 'overpaid' END AS state
FROM j
