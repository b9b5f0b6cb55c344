-- Every date from the first to the last placement date of the current orders.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), b AS (SELECT min(CAST(placed_at AS DATE)) AS lo, max(CAST(placed_at AS DATE)) AS hi FROM o),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(isodow(date) AS INTEGER) AS iso_weekday,
       ['Segunda','Terça','Quarta','Quinta','Sexta','Sábado','Domingo'][isodow(date)] AS weekday_name,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       isodow(date) IN (6, 7) AS is_weekend
FROM d
