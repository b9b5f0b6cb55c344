-- Current state of every order: its row with the greatest updated_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
) WHERE rn = 1
