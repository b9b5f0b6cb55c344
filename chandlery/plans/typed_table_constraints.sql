-- Violations of the declared schema of the typed tables.
SELECT * FROM (
SELECT 'categories' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) - count(name) AS violations FROM categories
UNION ALL
SELECT 'categories', 'name', 'length', count(*) FILTER (WHERE length(name) > 255) FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'slug' AS column_name, 'not_null' AS rule, count(*) - count(slug) AS violations FROM categories
UNION ALL
SELECT 'categories', 'slug', 'length', count(*) FILTER (WHERE length(slug) > 255) FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) - count(is_active) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM categories
UNION ALL
SELECT 'categories', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM categories
UNION ALL
SELECT 'products' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) - count(name) AS violations FROM products
UNION ALL
SELECT 'products', 'name', 'length', count(*) FILTER (WHERE length(name) > 255) FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand_id' AS column_name, 'not_null' AS rule, count(*) - count(brand_id) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, count(*) - count(category_id) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'ncm_code' AS column_name, 'not_null' AS rule, count(*) - count(ncm_code) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_of_measure' AS column_name, 'not_null' AS rule, count(*) - count(unit_of_measure) AS violations FROM products
UNION ALL
SELECT 'products', 'unit_of_measure', 'length', count(*) FILTER (WHERE length(unit_of_measure) > 255) FROM products
UNION ALL
SELECT 'products' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) - count(is_active) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM products
UNION ALL
SELECT 'products', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM products
UNION ALL
SELECT 'product_variants' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) - count(product_id) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'sku' AS column_name, 'not_null' AS rule, count(*) - count(sku) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants', 'sku', 'length', count(*) FILTER (WHERE length(sku) > 255) FROM product_variants
UNION ALL
SELECT 'product_variants', 'barcode_ean', 'length', count(*) FILTER (WHERE length(barcode_ean) > 255) FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'sale_price' AS column_name, 'not_null' AS rule, count(*) - count(sale_price) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'cost_price' AS column_name, 'not_null' AS rule, count(*) - count(cost_price) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'weight_kg' AS column_name, 'not_null' AS rule, count(*) - count(weight_kg) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'icms_rate' AS column_name, 'not_null' AS rule, count(*) - count(icms_rate) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'ipi_rate' AS column_name, 'not_null' AS rule, count(*) - count(ipi_rate) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) - count(is_active) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM product_variants
UNION ALL
SELECT 'product_variants', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM product_variants
UNION ALL
SELECT 'store_locations' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) - count(name) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'name', 'length', count(*) FILTER (WHERE length(name) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'location_type' AS column_name, 'not_null' AS rule, count(*) - count(location_type) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'location_type', 'length', count(*) FILTER (WHERE length(location_type) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'postal_code' AS column_name, 'not_null' AS rule, count(*) - count(postal_code) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'postal_code', 'length', count(*) FILTER (WHERE length(postal_code) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'street' AS column_name, 'not_null' AS rule, count(*) - count(street) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'street', 'length', count(*) FILTER (WHERE length(street) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'number' AS column_name, 'not_null' AS rule, count(*) - count(number) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'complement', 'length', count(*) FILTER (WHERE length(complement) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'district' AS column_name, 'not_null' AS rule, count(*) - count(district) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'district', 'length', count(*) FILTER (WHERE length(district) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'city' AS column_name, 'not_null' AS rule, count(*) - count(city) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'city', 'length', count(*) FILTER (WHERE length(city) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'state' AS column_name, 'not_null' AS rule, count(*) - count(state) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'state', 'length', count(*) FILTER (WHERE length(state) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'country' AS column_name, 'not_null' AS rule, count(*) - count(country) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'country', 'length', count(*) FILTER (WHERE length(country) > 255) FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) - count(is_active) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM store_locations
UNION ALL
SELECT 'store_locations', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM store_locations
UNION ALL
SELECT 'customer_accounts' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'person_type' AS column_name, 'not_null' AS rule, count(*) - count(person_type) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'person_type', 'length', count(*) FILTER (WHERE length(person_type) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'legal_name' AS column_name, 'not_null' AS rule, count(*) - count(legal_name) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'legal_name', 'length', count(*) FILTER (WHERE length(legal_name) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'trade_name', 'length', count(*) FILTER (WHERE length(trade_name) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'tax_id' AS column_name, 'not_null' AS rule, count(*) - count(tax_id) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'tax_id', 'length', count(*) FILTER (WHERE length(tax_id) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'state_registration', 'length', count(*) FILTER (WHERE length(state_registration) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'email', 'length', count(*) FILTER (WHERE length(email) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'phone', 'length', count(*) FILTER (WHERE length(phone) > 255) FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'is_active' AS column_name, 'not_null' AS rule, count(*) - count(is_active) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM customer_accounts
UNION ALL
SELECT 'customer_accounts', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM customer_accounts
UNION ALL
SELECT 'sale_orders' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'order_number' AS column_name, 'not_null' AS rule, count(*) - count(order_number) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'order_number', 'length', count(*) FILTER (WHERE length(order_number) > 255) FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'channel' AS column_name, 'not_null' AS rule, count(*) - count(channel) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'channel', 'length', count(*) FILTER (WHERE length(channel) > 255) FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) - count(customer_id) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'location_id' AS column_name, 'not_null' AS rule, count(*) - count(location_id) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'status' AS column_name, 'not_null' AS rule, count(*) - count(status) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'status', 'length', count(*) FILTER (WHERE length(status) > 255) FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'subtotal' AS column_name, 'not_null' AS rule, count(*) - count(subtotal) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'discount_amount' AS column_name, 'not_null' AS rule, count(*) - count(discount_amount) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'total' AS column_name, 'not_null' AS rule, count(*) - count(total) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'placed_at' AS column_name, 'not_null' AS rule, count(*) - count(placed_at) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM sale_orders
UNION ALL
SELECT 'sale_orders', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM sale_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) - count(order_id) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_variant_id' AS column_name, 'not_null' AS rule, count(*) - count(product_variant_id) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) - count(quantity) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, 'not_null' AS rule, count(*) - count(unit_price) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'icms_rate' AS column_name, 'not_null' AS rule, count(*) - count(icms_rate) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'ipi_rate' AS column_name, 'not_null' AS rule, count(*) - count(ipi_rate) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'line_total' AS column_name, 'not_null' AS rule, count(*) - count(line_total) AS violations FROM order_lines
UNION ALL
SELECT 'order_lines', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) - count(order_id) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, 'not_null' AS rule, count(*) - count(method) AS violations FROM payments
UNION ALL
SELECT 'payments', 'method', 'length', count(*) FILTER (WHERE length(method) > 255) FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'installments' AS column_name, 'not_null' AS rule, count(*) - count(installments) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, 'not_null' AS rule, count(*) - count(amount) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, 'not_null' AS rule, count(*) - count(status) AS violations FROM payments
UNION ALL
SELECT 'payments', 'status', 'length', count(*) FILTER (WHERE length(status) > 255) FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count(*) - count(updated_at) AS violations FROM payments
UNION ALL
SELECT 'payments', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM payments
UNION ALL
SELECT 'stock_movements' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'product_variant_id' AS column_name, 'not_null' AS rule, count(*) - count(product_variant_id) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'location_id' AS column_name, 'not_null' AS rule, count(*) - count(location_id) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'movement_type' AS column_name, 'not_null' AS rule, count(*) - count(movement_type) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements', 'movement_type', 'length', count(*) FILTER (WHERE length(movement_type) > 255) FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) - count(quantity) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements', 'reference_table', 'length', count(*) FILTER (WHERE length(reference_table) > 255) FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'occurred_at' AS column_name, 'not_null' AS rule, count(*) - count(occurred_at) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM stock_movements
UNION ALL
SELECT 'stock_movements', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM stock_movements
UNION ALL
SELECT 'return_items' AS table_name, 'id' AS column_name, 'not_null' AS rule, count(*) - count(id) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'return_id' AS column_name, 'not_null' AS rule, count(*) - count(return_id) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'return_number' AS column_name, 'not_null' AS rule, count(*) - count(return_number) AS violations FROM return_items
UNION ALL
SELECT 'return_items', 'return_number', 'length', count(*) FILTER (WHERE length(return_number) > 255) FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) - count(order_id) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'order_item_id' AS column_name, 'not_null' AS rule, count(*) - count(order_item_id) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) - count(customer_id) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'received_at_location_id' AS column_name, 'not_null' AS rule, count(*) - count(received_at_location_id) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'status' AS column_name, 'not_null' AS rule, count(*) - count(status) AS violations FROM return_items
UNION ALL
SELECT 'return_items', 'status', 'length', count(*) FILTER (WHERE length(status) > 255) FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'quantity' AS column_name, 'not_null' AS rule, count(*) - count(quantity) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'action' AS column_name, 'not_null' AS rule, count(*) - count(action) AS violations FROM return_items
UNION ALL
SELECT 'return_items', 'action', 'length', count(*) FILTER (WHERE length(action) > 255) FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'unit_refund_amount' AS column_name, 'not_null' AS rule, count(*) - count(unit_refund_amount) AS violations FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'created_at' AS column_name, 'not_null' AS rule, count(*) - count(created_at) AS violations FROM return_items
UNION ALL
SELECT 'return_items', 'id', 'duplicate_key', count(id) - count(DISTINCT id) FROM return_items
) WHERE violations > 0
