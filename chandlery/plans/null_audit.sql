-- Null count and fraction of every column of every exported table.
SELECT 'categories' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, (count(*) - count(name)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'slug' AS column_name, count(*) AS row_count, count(*) - count(slug) AS null_count, (count(*) - count(slug)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'parent_category_id' AS column_name, count(*) AS row_count, count(*) - count(parent_category_id) AS null_count, (count(*) - count(parent_category_id)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, (count(*) - count(is_active)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM categories
UNION ALL
SELECT 'products' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, (count(*) - count(name)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'description' AS column_name, count(*) AS row_count, count(*) - count(description) AS null_count, (count(*) - count(description)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'brand_id' AS column_name, count(*) AS row_count, count(*) - count(brand_id) AS null_count, (count(*) - count(brand_id)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'category_id' AS column_name, count(*) AS row_count, count(*) - count(category_id) AS null_count, (count(*) - count(category_id)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'ncm_code' AS column_name, count(*) AS row_count, count(*) - count(ncm_code) AS null_count, (count(*) - count(ncm_code)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_of_measure' AS column_name, count(*) AS row_count, count(*) - count(unit_of_measure) AS null_count, (count(*) - count(unit_of_measure)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, (count(*) - count(is_active)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'products' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM products
UNION ALL
SELECT 'product_variants' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, (count(*) - count(product_id)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'sku' AS column_name, count(*) AS row_count, count(*) - count(sku) AS null_count, (count(*) - count(sku)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'barcode_ean' AS column_name, count(*) AS row_count, count(*) - count(barcode_ean) AS null_count, (count(*) - count(barcode_ean)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'sale_price' AS column_name, count(*) AS row_count, count(*) - count(sale_price) AS null_count, (count(*) - count(sale_price)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'cost_price' AS column_name, count(*) AS row_count, count(*) - count(cost_price) AS null_count, (count(*) - count(cost_price)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'weight_kg' AS column_name, count(*) AS row_count, count(*) - count(weight_kg) AS null_count, (count(*) - count(weight_kg)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'icms_rate' AS column_name, count(*) AS row_count, count(*) - count(icms_rate) AS null_count, (count(*) - count(icms_rate)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'ipi_rate' AS column_name, count(*) AS row_count, count(*) - count(ipi_rate) AS null_count, (count(*) - count(ipi_rate)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, (count(*) - count(is_active)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'product_variants' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM product_variants
UNION ALL
SELECT 'store_locations' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, (count(*) - count(name)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'location_type' AS column_name, count(*) AS row_count, count(*) - count(location_type) AS null_count, (count(*) - count(location_type)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'postal_code' AS column_name, count(*) AS row_count, count(*) - count(postal_code) AS null_count, (count(*) - count(postal_code)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'street' AS column_name, count(*) AS row_count, count(*) - count(street) AS null_count, (count(*) - count(street)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'number' AS column_name, count(*) AS row_count, count(*) - count(number) AS null_count, (count(*) - count(number)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'complement' AS column_name, count(*) AS row_count, count(*) - count(complement) AS null_count, (count(*) - count(complement)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'district' AS column_name, count(*) AS row_count, count(*) - count(district) AS null_count, (count(*) - count(district)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, (count(*) - count(city)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count, (count(*) - count(state)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, (count(*) - count(country)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, (count(*) - count(is_active)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'store_locations' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM store_locations
UNION ALL
SELECT 'customer_accounts' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'person_type' AS column_name, count(*) AS row_count, count(*) - count(person_type) AS null_count, (count(*) - count(person_type)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'legal_name' AS column_name, count(*) AS row_count, count(*) - count(legal_name) AS null_count, (count(*) - count(legal_name)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'trade_name' AS column_name, count(*) AS row_count, count(*) - count(trade_name) AS null_count, (count(*) - count(trade_name)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'tax_id' AS column_name, count(*) AS row_count, count(*) - count(tax_id) AS null_count, (count(*) - count(tax_id)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'state_registration' AS column_name, count(*) AS row_count, count(*) - count(state_registration) AS null_count, (count(*) - count(state_registration)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count, (count(*) - count(email)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count, (count(*) - count(phone)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, (count(*) - count(is_active)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'customer_accounts' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM customer_accounts
UNION ALL
SELECT 'sale_orders' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'order_number' AS column_name, count(*) AS row_count, count(*) - count(order_number) AS null_count, (count(*) - count(order_number)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'channel' AS column_name, count(*) AS row_count, count(*) - count(channel) AS null_count, (count(*) - count(channel)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, (count(*) - count(customer_id)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'salesperson_id' AS column_name, count(*) AS row_count, count(*) - count(salesperson_id) AS null_count, (count(*) - count(salesperson_id)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'location_id' AS column_name, count(*) AS row_count, count(*) - count(location_id) AS null_count, (count(*) - count(location_id)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, (count(*) - count(status)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'subtotal' AS column_name, count(*) AS row_count, count(*) - count(subtotal) AS null_count, (count(*) - count(subtotal)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'discount_amount' AS column_name, count(*) AS row_count, count(*) - count(discount_amount) AS null_count, (count(*) - count(discount_amount)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'total' AS column_name, count(*) AS row_count, count(*) - count(total) AS null_count, (count(*) - count(total)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'placed_at' AS column_name, count(*) AS row_count, count(*) - count(placed_at) AS null_count, (count(*) - count(placed_at)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'sale_orders' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM sale_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, (count(*) - count(order_id)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_variant_id' AS column_name, count(*) AS row_count, count(*) - count(product_variant_id) AS null_count, (count(*) - count(product_variant_id)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count, (count(*) - count(quantity)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) AS row_count, count(*) - count(unit_price) AS null_count, (count(*) - count(unit_price)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'icms_rate' AS column_name, count(*) AS row_count, count(*) - count(icms_rate) AS null_count, (count(*) - count(icms_rate)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'ipi_rate' AS column_name, count(*) AS row_count, count(*) - count(ipi_rate) AS null_count, (count(*) - count(ipi_rate)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'line_total' AS column_name, count(*) AS row_count, count(*) - count(line_total) AS null_count, (count(*) - count(line_total)) / count(*) AS null_fraction FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, (count(*) - count(order_id)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, count(*) AS row_count, count(*) - count(method) AS null_count, (count(*) - count(method)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'installments' AS column_name, count(*) AS row_count, count(*) - count(installments) AS null_count, (count(*) - count(installments)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_count, (count(*) - count(amount)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, (count(*) - count(status)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'paid_at' AS column_name, count(*) AS row_count, count(*) - count(paid_at) AS null_count, (count(*) - count(paid_at)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, (count(*) - count(updated_at)) / count(*) AS null_fraction FROM payments
UNION ALL
SELECT 'stock_movements' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'product_variant_id' AS column_name, count(*) AS row_count, count(*) - count(product_variant_id) AS null_count, (count(*) - count(product_variant_id)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'location_id' AS column_name, count(*) AS row_count, count(*) - count(location_id) AS null_count, (count(*) - count(location_id)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'movement_type' AS column_name, count(*) AS row_count, count(*) - count(movement_type) AS null_count, (count(*) - count(movement_type)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count, (count(*) - count(quantity)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'reference_table' AS column_name, count(*) AS row_count, count(*) - count(reference_table) AS null_count, (count(*) - count(reference_table)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'reference_id' AS column_name, count(*) AS row_count, count(*) - count(reference_id) AS null_count, (count(*) - count(reference_id)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'employee_id' AS column_name, count(*) AS row_count, count(*) - count(employee_id) AS null_count, (count(*) - count(employee_id)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) - count(notes) AS null_count, (count(*) - count(notes)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'occurred_at' AS column_name, count(*) AS row_count, count(*) - count(occurred_at) AS null_count, (count(*) - count(occurred_at)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'stock_movements' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM stock_movements
UNION ALL
SELECT 'return_items' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, (count(*) - count(id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'return_id' AS column_name, count(*) AS row_count, count(*) - count(return_id) AS null_count, (count(*) - count(return_id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'return_number' AS column_name, count(*) AS row_count, count(*) - count(return_number) AS null_count, (count(*) - count(return_number)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, (count(*) - count(order_id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count, count(*) - count(order_item_id) AS null_count, (count(*) - count(order_item_id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, (count(*) - count(customer_id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'received_at_location_id' AS column_name, count(*) AS row_count, count(*) - count(received_at_location_id) AS null_count, (count(*) - count(received_at_location_id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, (count(*) - count(status)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'reason' AS column_name, count(*) AS row_count, count(*) - count(reason) AS null_count, (count(*) - count(reason)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count, (count(*) - count(quantity)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'action' AS column_name, count(*) AS row_count, count(*) - count(action) AS null_count, (count(*) - count(action)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'exchange_variant_id' AS column_name, count(*) AS row_count, count(*) - count(exchange_variant_id) AS null_count, (count(*) - count(exchange_variant_id)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'unit_refund_amount' AS column_name, count(*) AS row_count, count(*) - count(unit_refund_amount) AS null_count, (count(*) - count(unit_refund_amount)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'return_items' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, (count(*) - count(created_at)) / count(*) AS null_fraction FROM return_items
UNION ALL
SELECT 'csv_exports' AS table_name, 'export_id' AS column_name, count(*) AS row_count, count(*) - count(export_id) AS null_count, (count(*) - count(export_id)) / count(*) AS null_fraction FROM csv_exports
UNION ALL
SELECT 'csv_exports' AS table_name, 'file_name' AS column_name, count(*) AS row_count, count(*) - count(file_name) AS null_count, (count(*) - count(file_name)) / count(*) AS null_fraction FROM csv_exports
UNION ALL
SELECT 'csv_exports' AS table_name, 'line_no' AS column_name, count(*) AS row_count, count(*) - count(line_no) AS null_count, (count(*) - count(line_no)) / count(*) AS null_fraction FROM csv_exports
UNION ALL
SELECT 'csv_exports' AS table_name, 'line' AS column_name, count(*) AS row_count, count(*) - count(line) AS null_count, (count(*) - count(line)) / count(*) AS null_fraction FROM csv_exports
