-- Raw spellings of coded columns and their normalised form.
SELECT 'sale_orders' AS table_name, 'channel' AS column_name, channel AS raw_value, lower(trim(channel, E' \t\n\r')) AS normalized, count(*) AS row_count FROM sale_orders GROUP BY channel
UNION ALL
SELECT 'sale_orders' AS table_name, 'status' AS column_name, status AS raw_value, lower(trim(status, E' \t\n\r')) AS normalized, count(*) AS row_count FROM sale_orders GROUP BY status
UNION ALL
SELECT 'payments' AS table_name, 'method' AS column_name, method AS raw_value, lower(trim(method, E' \t\n\r')) AS normalized, count(*) AS row_count FROM payments GROUP BY method
UNION ALL
SELECT 'payments' AS table_name, 'status' AS column_name, status AS raw_value, lower(trim(status, E' \t\n\r')) AS normalized, count(*) AS row_count FROM payments GROUP BY status
UNION ALL
SELECT 'stock_movements' AS table_name, 'movement_type' AS column_name, movement_type AS raw_value, lower(trim(movement_type, E' \t\n\r')) AS normalized, count(*) AS row_count FROM stock_movements GROUP BY movement_type
UNION ALL
SELECT 'return_items' AS table_name, 'status' AS column_name, status AS raw_value, lower(trim(status, E' \t\n\r')) AS normalized, count(*) AS row_count FROM return_items GROUP BY status
UNION ALL
SELECT 'return_items' AS table_name, 'action' AS column_name, action AS raw_value, lower(trim(action, E' \t\n\r')) AS normalized, count(*) AS row_count FROM return_items GROUP BY action
