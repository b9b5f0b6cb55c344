-- Stock on hand, movement count and last movement per variant and location.
SELECT product_variant_id, location_id, CAST(sum(quantity) AS DECIMAL(38,4)) AS on_hand, count(*) AS movements,
       max(occurred_at) AS last_movement_at
FROM stock_movements GROUP BY 1, 2
