-- rolling_12_month_rate: reference result over the warehouse chain in warehouse.sql.
SELECT borough, date_key, trailing_count, trailing_count / CAST(NULLIF(p.population, 0) AS DOUBLE) * 1000 AS rate FROM (
  SELECT borough_id, borough, date_key,
         sum(incidents) OVER (PARTITION BY borough_id ORDER BY date_key ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_count,
         row_number() OVER (PARTITION BY borough_id ORDER BY date_key) AS idx
  FROM borough_calendar) c
LEFT JOIN dim_population p ON p.borough_id = c.borough_id AND p.year = c.date_key // 100
WHERE idx >= 12
