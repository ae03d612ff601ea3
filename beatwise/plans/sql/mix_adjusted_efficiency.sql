, city AS (
  SELECT crime_type_id, crime_date // 100 AS year, avg(CASE WHEN is_warning OR is_penalty THEN 1.0 ELSE 0.0 END) AS rate
  FROM categorised GROUP BY 1, 2
)
SELECT b.borough_name AS borough, CAST(c.crime_date // 100 AS INTEGER) AS year, count(*) AS crimes,
       count(*) FILTER (WHERE is_warning OR is_penalty) AS actions, sum(t.rate) AS expected,
       count(*) FILTER (WHERE is_warning OR is_penalty) / nullif(sum(t.rate), 0) AS efficiency_index
FROM categorised c JOIN city t ON t.crime_type_id = c.crime_type_id AND t.year = c.crime_date // 100
JOIN dim_borough b ON b.borough_id = c.borough_id GROUP BY 1, 2
