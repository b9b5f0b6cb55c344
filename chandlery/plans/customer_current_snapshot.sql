-- Current customer table: the latest version of every customer id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM customer_accounts
) WHERE rn = 1
