-- Orders, revenue, ticket, customers and store share per salesperson and year.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), m AS (
  SELECT salesperson_id, CAST(year(placed_at) AS INTEGER) AS year, count(*) AS orders,
         CAST(sum(total) AS DECIMAL(38,4)) AS revenue, count(DISTINCT customer_id) AS customers,
         count(*) FILTER (WHERE lower(trim(channel, E' \t\n\r')) = 'pos') AS store_orders
  FROM o WHERE salesperson_id IS NOT NULL GROUP BY 1, 2
)
SELECT salesperson_id, year, orders, revenue, CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * orders) // (200 * orders)) AS DECIMAL(38,2)) / 100 AS avg_ticket, customers,
       store_orders / orders AS store_share
FROM m
