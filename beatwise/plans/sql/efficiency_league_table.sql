-- efficiency_league_table: reference result over the warehouse chain in warehouse.sql.
SELECT borough, year, crimes, actions, action_ratio,
       CAST(rank() OVER (PARTITION BY year ORDER BY action_ratio DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(rank() OVER (PARTITION BY year ORDER BY crimes / CAST(NULLIF(population, 0) AS DOUBLE) * 1000 DESC NULLS LAST) AS INTEGER) AS rank_per_1000
FROM (
  SELECT b.borough_name AS borough, CAST(m.crime_date // 100 AS INTEGER) AS year, CAST(sum(m.crime_count) AS BIGINT) AS crimes,
         CAST(sum(m.warnings + m.penalties) AS BIGINT) AS actions,
         sum(m.warnings + m.penalties) / CAST(sum(m.crime_count) AS DOUBLE) AS action_ratio, max(p.population) AS population
  FROM month_counts m JOIN dim_population p ON p.pop_id = m.pop_id
  JOIN dim_weather w ON w.weather_id = m.weather_id JOIN dim_borough b ON b.borough_id = m.borough_id
  GROUP BY 1, 2)
