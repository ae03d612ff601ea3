-- category_counts: reference result over the warehouse chain in warehouse.sql.
SELECT b.borough_name AS borough, CAST(m.crime_date // 100 AS INTEGER) AS year, CAST(m.crime_date % 100 AS INTEGER) AS month,
       m.theft_count, m.violent_count, m.asb_count, m.other_count, m.crime_count AS total_count, p.population, m.weather_id
FROM month_counts m JOIN dim_population p ON p.pop_id = m.pop_id JOIN dim_borough b ON b.borough_id = m.borough_id
