-- Validity intervals of customer versions.
WITH v AS (SELECT DISTINCT id, updated_at, email, phone, is_active, legal_name FROM customer_accounts)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current, email, phone, is_active, legal_name
FROM v
