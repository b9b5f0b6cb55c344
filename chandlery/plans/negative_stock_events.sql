-- Variant-location pairs whose running balance went below zero.
WITH b AS (
  SELECT id, product_variant_id, location_id, occurred_at,
         sum(quantity) OVER (PARTITION BY product_variant_id, location_id ORDER BY occurred_at, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM stock_movements
), n AS (SELECT * FROM b WHERE balance < 0),
per AS (
  SELECT product_variant_id, location_id, arg_min(occurred_at, (occurred_at, id)) AS first_negative_at,
         arg_min(id, (occurred_at, id)) AS first_negative_movement_id, CAST(min(balance) AS DECIMAL(38,4)) AS min_balance,
         count(*) AS negative_movements
  FROM n GROUP BY 1, 2
)
SELECT per.*, v.sku FROM per LEFT JOIN product_variants v ON v.id = per.product_variant_id
