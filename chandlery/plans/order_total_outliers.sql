-- Orders outside the 1.5 IQR fences of all order totals.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), q AS (SELECT quantile_cont(CAST(total AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(total AS DOUBLE), 0.75) AS q3 FROM o),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT o.id AS order_id, lower(trim(channel, E' \t\n\r')) AS channel, total, lower_fence, upper_fence
FROM o, f WHERE CAST(total AS DOUBLE) < lower_fence OR CAST(total AS DOUBLE) > upper_fence
