-- Headline figures: orders, customers, buying customers, products, revenue, average ticket.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), h AS (
  SELECT count(*) AS orders, count(DISTINCT customer_id) AS buying_customers,
         CAST(coalesce(sum(total), 0) AS DECIMAL(38,4)) AS revenue FROM o
)
SELECT orders, (SELECT count(DISTINCT id) FROM customer_accounts) AS customers, buying_customers,
       (SELECT count(*) FROM products) AS products, revenue,
       CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * orders) // (200 * orders)) AS DECIMAL(38,2)) / 100 AS avg_ticket
FROM h
