-- Lines whose total differs from quantity times unit price.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT id AS line_id, order_id, quantity, unit_price, line_total,
       CAST(quantity * unit_price AS DECIMAL(38,4)) AS expected,
       CAST(line_total - quantity * unit_price AS DECIMAL(38,4)) AS difference
FROM l WHERE line_total <> quantity * unit_price
