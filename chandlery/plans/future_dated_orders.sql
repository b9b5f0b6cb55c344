-- Current orders placed at or after 2026-07-01.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
)
SELECT id AS order_id, placed_at, created_at, lower(trim(channel, E' \t\n\r')) AS channel, total,
       CAST(date_diff('day', DATE '2026-07-01', CAST(placed_at AS DATE)) AS INTEGER) AS days_ahead
FROM o WHERE placed_at >= TIMESTAMP '2026-07-01 00:00:00'
