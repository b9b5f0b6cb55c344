-- Current orders that no order line points to.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
)
SELECT id AS order_id, lower(trim(channel, E' \t\n\r')) AS channel, status, total, placed_at
FROM o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.id)
