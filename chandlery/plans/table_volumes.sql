-- Stored rows and distinct first-column values per table, plus their total.
WITH v AS (
SELECT 'categories' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM categories
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM products
UNION ALL
SELECT 'product_variants' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM product_variants
UNION ALL
SELECT 'store_locations' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM store_locations
UNION ALL
SELECT 'customer_accounts' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM customer_accounts
UNION ALL
SELECT 'sale_orders' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM sale_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM payments
UNION ALL
SELECT 'stock_movements' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM stock_movements
UNION ALL
SELECT 'return_items' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM return_items
UNION ALL
SELECT 'csv_exports' AS table_name, count(*) AS row_count, count(DISTINCT export_id) AS distinct_keys FROM csv_exports
)
SELECT * FROM v UNION ALL SELECT 'total', sum(row_count), sum(distinct_keys) FROM v
