-- Returns, items and refund value per reason and action.
WITH ri AS (SELECT DISTINCT * FROM return_items),
x AS (SELECT *, nullif(trim(reason, E' \t\n\r'), '') AS rsn FROM ri)
SELECT rsn AS reason, action, count(DISTINCT return_id) AS returns, count(*) AS items,
       CAST(sum(quantity * unit_refund_amount) AS DECIMAL(38,8)) AS refund_amount,
       count(*) FILTER (WHERE lower(trim(status, E' \t\n\r')) = 'rejected') AS rejected_items
FROM x GROUP BY rsn, action
