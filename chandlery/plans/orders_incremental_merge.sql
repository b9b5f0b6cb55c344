-- Orders table after merging every daily batch: the latest version of each order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
) WHERE rn = 1
