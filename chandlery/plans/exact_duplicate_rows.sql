-- Rows repeated verbatim per table.
SELECT 'categories' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM categories GROUP BY id, name, slug, parent_category_id, is_active, created_at, updated_at)
UNION ALL
SELECT 'products' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM products GROUP BY id, name, description, brand_id, category_id, ncm_code, unit_of_measure, is_active, created_at, updated_at)
UNION ALL
SELECT 'product_variants' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM product_variants GROUP BY id, product_id, sku, barcode_ean, sale_price, cost_price, weight_kg, icms_rate, ipi_rate, is_active, created_at, updated_at)
UNION ALL
SELECT 'store_locations' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM store_locations GROUP BY id, name, location_type, postal_code, street, number, complement, district, city, state, country, is_active, created_at, updated_at)
UNION ALL
SELECT 'customer_accounts' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM customer_accounts GROUP BY id, person_type, legal_name, trade_name, tax_id, state_registration, email, phone, is_active, created_at, updated_at)
UNION ALL
SELECT 'sale_orders' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM sale_orders GROUP BY id, order_number, channel, customer_id, salesperson_id, location_id, status, subtotal, discount_amount, total, placed_at, created_at, updated_at)
UNION ALL
SELECT 'order_lines' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM order_lines GROUP BY id, order_id, product_variant_id, quantity, unit_price, icms_rate, ipi_rate, line_total)
UNION ALL
SELECT 'payments' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM payments GROUP BY id, order_id, method, installments, amount, status, paid_at, created_at, updated_at)
UNION ALL
SELECT 'stock_movements' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM stock_movements GROUP BY id, product_variant_id, location_id, movement_type, quantity, reference_table, reference_id, employee_id, notes, occurred_at, created_at)
UNION ALL
SELECT 'return_items' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM return_items GROUP BY id, return_id, return_number, order_id, order_item_id, customer_id, received_at_location_id, status, reason, quantity, action, exchange_variant_id, unit_refund_amount, created_at)
UNION ALL
SELECT 'csv_exports' AS table_name, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups FROM (SELECT count(*) AS n FROM csv_exports GROUP BY export_id, file_name, line_no, line)
