-- Balance after every movement, per variant and location in event-time order.
SELECT id AS movement_id, product_variant_id, location_id, occurred_at, movement_type, quantity,
       CAST(sum(quantity) OVER (PARTITION BY product_variant_id, location_id ORDER BY occurred_at, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS balance
FROM stock_movements
