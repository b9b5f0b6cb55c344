-- Mean daily store sales per location and ISO weekday over the complete calendar.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM sale_orders
  ) WHERE rn = 1
), b AS (SELECT min(CAST(placed_at AS DATE)) AS lo, max(CAST(placed_at AS DATE)) AS hi FROM o),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
days AS (SELECT CAST(isodow(date) AS INTEGER) AS iso_weekday, count(*) AS days FROM cal GROUP BY 1),
daily AS (
  SELECT location_id, CAST(placed_at AS DATE) AS date, sum(total) AS sales FROM o
  WHERE lower(trim(channel, E' \t\n\r')) = 'pos' GROUP BY 1, 2
), sold AS (
  SELECT location_id, CAST(isodow(date) AS INTEGER) AS iso_weekday, count(*) AS selling_days, sum(sales) AS revenue
  FROM daily GROUP BY 1, 2
), grid AS (
  SELECT l.location_id, d.iso_weekday, d.days FROM (SELECT DISTINCT location_id FROM daily) l, days d
), r AS (
  SELECT g.location_id, s2.name AS location_name, g.iso_weekday, g.days,
         coalesce(s.selling_days, 0) AS selling_days, CAST(coalesce(s.revenue, 0) AS DECIMAL(38,4)) AS revenue
  FROM grid g LEFT JOIN sold s USING (location_id, iso_weekday)
  LEFT JOIN store_locations s2 ON s2.id = g.location_id
)
SELECT *, CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * days) // (200 * days)) AS DECIMAL(38,2)) / 100 AS avg_sales,
       row_number() OVER (PARTITION BY location_id ORDER BY CAST(((2 * CAST(revenue * 10000 AS HUGEINT) + 100 * days) // (200 * days)) AS DECIMAL(38,2)) / 100, iso_weekday) AS rank
FROM r
