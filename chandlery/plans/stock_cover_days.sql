-- Days of stock left at the sales rate of the 90 days before 2026-07-01.
WITH m AS (SELECT * FROM stock_movements WHERE occurred_at < TIMESTAMP '2026-07-01 00:00:00'),
per AS (
  SELECT product_variant_id, location_id, CAST(sum(quantity) AS DECIMAL(38,4)) AS on_hand,
         (0 - coalesce(sum(quantity) FILTER (WHERE movement_type = 'sale'
              AND occurred_at >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY), 0)) / 90.0 AS daily_rate
  FROM m GROUP BY 1, 2
)
SELECT product_variant_id, location_id, on_hand, CAST(daily_rate AS DOUBLE) AS daily_rate,
       CASE WHEN daily_rate = 0 THEN NULL WHEN on_hand <= 0 THEN 0.0 ELSE CAST(on_hand AS DOUBLE) / daily_rate END AS cover_days
FROM per
