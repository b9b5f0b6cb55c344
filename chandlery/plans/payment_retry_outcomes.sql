-- Orders whose first payment was refused: recovered later, and with the same method.
WITH p AS (SELECT DISTINCT * FROM payments),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at, id) AS rn FROM p) WHERE rn = 1
), r AS (SELECT * FROM f WHERE lower(trim(status, E' \t\n\r')) = 'refused'),
x AS (
  SELECT r.order_id, r.method,
         EXISTS (SELECT 1 FROM p WHERE p.order_id = r.order_id AND lower(trim(p.status, E' \t\n\r')) = 'approved' AND p.created_at > r.created_at) AS rec,
         EXISTS (SELECT 1 FROM p WHERE p.order_id = r.order_id AND lower(trim(p.status, E' \t\n\r')) = 'approved' AND p.created_at > r.created_at AND p.method = r.method) AS same
  FROM r
)
SELECT method, count(*) AS refused_first_orders, count(*) FILTER (WHERE rec) AS recovered,
       count(*) FILTER (WHERE same) AS recovered_same_method, count(*) FILTER (WHERE rec) / count(*) AS recovery_rate
FROM x GROUP BY method
