-- Own and subtree units and revenue per category over the category tree.
WITH RECURSIVE o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM order_lines),
sold AS (
  SELECT c.id AS category_id, l.quantity, l.line_total
  FROM l JOIN o ON o.id = l.order_id
  JOIN product_variants v ON v.id = l.product_variant_id
  JOIN products p ON p.id = v.product_id
  JOIN categories c ON c.id = p.category_id
), cats AS (
  SELECT c.id, c.name, CASE WHEN p.id IS NOT NULL THEN c.parent_category_id END AS parent_id
  FROM categories c LEFT JOIN categories p ON p.id = c.parent_category_id
), paths(d, a, dist) AS (
  SELECT id, id, 0 FROM cats
  UNION ALL
  SELECT paths.d, cats.parent_id, paths.dist + 1 FROM paths JOIN cats ON cats.id = paths.a
  WHERE cats.parent_id IS NOT NULL AND paths.dist < 64
), own AS (
  SELECT category_id, CAST(sum(quantity) AS BIGINT) AS u, CAST(sum(line_total) AS DECIMAL(38,4)) AS r
  FROM sold GROUP BY 1
), depth AS (SELECT d, max(dist) AS depth, arg_max(a, dist) AS root_id FROM paths GROUP BY d),
sub AS (
  SELECT paths.a, CAST(sum(own.u) AS BIGINT) AS su, CAST(sum(own.r) AS DECIMAL(38,4)) AS sr
  FROM paths LEFT JOIN own ON own.category_id = paths.d GROUP BY paths.a
)
SELECT cats.id AS category_id, cats.name AS category_name, CAST(depth.depth AS INTEGER) AS depth, depth.root_id,
       coalesce(own.u, 0) AS own_units, CAST(coalesce(own.r, 0) AS DECIMAL(38,4)) AS own_revenue,
       coalesce(sub.su, 0) AS subtree_units, CAST(coalesce(sub.sr, 0) AS DECIMAL(38,4)) AS subtree_revenue
FROM cats JOIN depth ON depth.d = cats.id LEFT JOIN own ON own.category_id = cats.id
LEFT JOIN sub ON sub.a = cats.id
