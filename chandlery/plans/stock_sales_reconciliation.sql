-- Sale movements that disagree with the order line they cite.
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT * FROM stock_movements WHERE movement_type = 'sale' AND reference_table = 'order_items'),
j AS (
  SELECT m.id AS movement_id, m.reference_id,
         CASE WHEN m.reference_id IS NULL OR l.id IS NULL THEN 'missing_line'
              WHEN l.product_variant_id <> m.product_variant_id THEN 'variant_mismatch'
              WHEN m.quantity <> -l.quantity THEN 'quantity_mismatch' END AS issue,
         m.quantity AS movement_quantity
  FROM m LEFT JOIN l ON l.id = m.reference_id
)
SELECT * FROM j WHERE issue IS NOT NULL
