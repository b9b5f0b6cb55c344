-- Gross revenue, granted refunds and net revenue per month.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), ri AS (SELECT DISTINCT * FROM return_items WHERE lower(trim(status, E' \t\n\r')) IN ('approved', 'received')),
g AS (SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, sum(total) AS g FROM o GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, sum(quantity * unit_refund_amount) AS r FROM ri GROUP BY 1)
SELECT coalesce(g.month, r.month) AS month, CAST(coalesce(g, 0) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(coalesce(r, 0) AS DECIMAL(38,8)) AS refunds, CAST(coalesce(g, 0) - coalesce(r, 0) AS DECIMAL(38,8)) AS net_revenue
FROM g FULL JOIN r ON g.month = r.month
