-- Mean daily store sales per ISO weekday over the complete calendar, days without sales as zero.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), b AS (SELECT min(CAST(placed_at AS DATE)) AS lo, max(CAST(placed_at AS DATE)) AS hi FROM o),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
daily AS (
  SELECT CAST(placed_at AS DATE) AS date, sum(total) AS sales FROM o
  WHERE lower(trim(channel, E' \t\n\r')) = 'pos' GROUP BY 1
), per AS (
  SELECT CAST(isodow(cal.date) AS INTEGER) AS iso_weekday, count(*) AS days, count(sales) AS selling_days,
         CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS revenue
  FROM cal LEFT JOIN daily USING (date) GROUP BY 1
)
SELECT iso_weekday, ['Segunda','Terça','Quarta','Quinta','Sexta','Sábado','Domingo'][iso_weekday] AS weekday_name,
       days, selling_days, revenue, CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * days) // (200 * days)) AS DECIMAL(38,2)) / 100 AS avg_sales,
       CASE WHEN selling_days > 0 THEN CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * selling_days) // (200 * selling_days)) AS DECIMAL(38,2)) / 100 END AS avg_selling_day_sales,
       row_number() OVER (ORDER BY CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * days) // (200 * days)) AS DECIMAL(38,2)) / 100, iso_weekday) AS rank
FROM per
