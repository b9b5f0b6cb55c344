-- Approved payments per month and method with each method's monthly share.
WITH p AS (SELECT DISTINCT * FROM payments),
per AS (
  SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, method, count(*) AS payments,
         CAST(sum(amount) AS DECIMAL(38,4)) AS amount, avg(installments) AS avg_installments
  FROM p WHERE lower(trim(status, E' \t\n\r')) = 'approved' GROUP BY 1, 2
)
SELECT month, method, payments, amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) AS share, avg_installments
FROM per
