-- unresolved_share: reference result over the warehouse chain in warehouse.sql.
SELECT borough, year, month, incidents, unresolved, unresolved / CAST(incidents AS DOUBLE) AS share FROM (
  SELECT b.borough_name AS borough, CAST(f.crime_date // 100 AS INTEGER) AS year, CAST(f.crime_date % 100 AS INTEGER) AS month,
         count(*) AS incidents,
         count(*) FILTER (WHERE f.final_outcome_id = 0 OR z.n = 'under investigation') AS unresolved
  FROM incident_facts f JOIN dim_borough b ON b.borough_id = f.borough_id
  LEFT JOIN dict_final_outcome z ON z.final_outcome_id = f.final_outcome_id
  GROUP BY 1, 2, 3)
