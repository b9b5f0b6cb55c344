-- Profile of the raw orders export, every stored row counted.
SELECT count(*) AS row_count, 13 AS column_count, min(placed_at) AS first_placed_at, max(placed_at) AS last_placed_at,
       min(total) AS min_total, max(total) AS max_total, avg(CAST(total AS DOUBLE)) AS mean_total,
       count(*) FILTER (WHERE total < 0) AS negative_totals, count(*) FILTER (WHERE total IS NULL) AS null_totals,
       (count(*) * 13 - count(id) - count(order_number) - count(channel) - count(customer_id) - count(salesperson_id)
        - count(location_id) - count(status) - count(subtotal) - count(discount_amount) - count(total)
        - count(placed_at) - count(created_at) - count(updated_at)) AS null_cells
FROM sale_orders
