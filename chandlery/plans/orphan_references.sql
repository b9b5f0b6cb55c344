-- References whose target row does not exist.
SELECT 'order_lines' AS child_table, 'order_id' AS child_column, 'sale_orders' AS parent_table, count(order_id) AS child_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)) AS orphan_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS child_table, 'product_variant_id' AS child_column, 'product_variants' AS parent_table, count(product_variant_id) AS child_rows, count(*) FILTER (WHERE product_variant_id IS NOT NULL AND product_variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT product_variant_id) FILTER (WHERE product_variant_id IS NOT NULL AND product_variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)) AS orphan_values FROM order_lines
UNION ALL
SELECT 'sale_orders' AS child_table, 'customer_id' AS child_column, 'customer_accounts' AS parent_table, count(customer_id) AS child_rows, count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_accounts WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customer_accounts WHERE id IS NOT NULL)) AS orphan_values FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS child_table, 'location_id' AS child_column, 'store_locations' AS parent_table, count(location_id) AS child_rows, count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM store_locations WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT location_id) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM store_locations WHERE id IS NOT NULL)) AS orphan_values FROM sale_orders
UNION ALL
SELECT 'payments' AS child_table, 'order_id' AS child_column, 'sale_orders' AS parent_table, count(order_id) AS child_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)) AS orphan_values FROM payments
UNION ALL
SELECT 'stock_movements' AS child_table, 'product_variant_id' AS child_column, 'product_variants' AS parent_table, count(product_variant_id) AS child_rows, count(*) FILTER (WHERE product_variant_id IS NOT NULL AND product_variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT product_variant_id) FILTER (WHERE product_variant_id IS NOT NULL AND product_variant_id NOT IN (SELECT id FROM product_variants WHERE id IS NOT NULL)) AS orphan_values FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS child_table, 'location_id' AS child_column, 'store_locations' AS parent_table, count(location_id) AS child_rows, count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM store_locations WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT location_id) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM store_locations WHERE id IS NOT NULL)) AS orphan_values FROM stock_movements
UNION ALL
SELECT 'return_items' AS child_table, 'order_id' AS child_column, 'sale_orders' AS parent_table, count(order_id) AS child_rows, count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM sale_orders WHERE id IS NOT NULL)) AS orphan_values FROM return_items
UNION ALL
SELECT 'return_items' AS child_table, 'order_item_id' AS child_column, 'order_lines' AS parent_table, count(order_item_id) AS child_rows, count(*) FILTER (WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT id FROM order_lines WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT order_item_id) FILTER (WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT id FROM order_lines WHERE id IS NOT NULL)) AS orphan_values FROM return_items
UNION ALL
SELECT 'product_variants' AS child_table, 'product_id' AS child_column, 'products' AS parent_table, count(product_id) AS child_rows, count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)) AS orphan_values FROM product_variants
UNION ALL
SELECT 'products' AS child_table, 'category_id' AS child_column, 'categories' AS parent_table, count(category_id) AS child_rows, count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT category_id) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)) AS orphan_values FROM products
UNION ALL
SELECT 'categories' AS child_table, 'parent_category_id' AS child_column, 'categories' AS parent_table, count(parent_category_id) AS child_rows, count(*) FILTER (WHERE parent_category_id IS NOT NULL AND parent_category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)) AS orphan_rows, count(DISTINCT parent_category_id) FILTER (WHERE parent_category_id IS NOT NULL AND parent_category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)) AS orphan_values FROM categories
