-- Open orders placed before 2026-07-01 without an approved payment.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), p AS (SELECT DISTINCT * FROM payments),
per AS (
  SELECT order_id, count(*) FILTER (WHERE lower(trim(status, E' \t\n\r')) = 'approved') AS approved,
         arg_max(status, (updated_at, id)) AS last_payment_status
  FROM p GROUP BY 1
)
SELECT o.id AS order_id, lower(trim(o.channel, E' \t\n\r')) AS channel, o.status, o.total, o.placed_at,
       CAST(date_diff('day', CAST(o.placed_at AS DATE), DATE '2026-07-01') AS INTEGER) AS days_open,
       per.last_payment_status
FROM o LEFT JOIN per ON per.order_id = o.id
WHERE lower(trim(o.status, E' \t\n\r')) <> 'cancelled' AND o.placed_at < TIMESTAMP '2026-07-01 00:00:00'
  AND coalesce(per.approved, 0) = 0
