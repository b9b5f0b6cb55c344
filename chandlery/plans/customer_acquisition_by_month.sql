-- Active, new and returning customers per month of their orders.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), cm AS (
  SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, count(*) AS n, sum(total) AS rev
  FROM o GROUP BY 1, 2
), f AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY 1)
SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning_customers,
       sum(n) AS orders, CAST(sum(rev) AS DECIMAL(38,4)) AS revenue
FROM cm JOIN f USING (customer_id) GROUP BY month
