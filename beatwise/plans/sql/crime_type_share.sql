-- crime_type_share: reference result over the warehouse chain in warehouse.sql.
SELECT borough, year, crime_type, incidents, incidents / CAST(sum(incidents) OVER (PARTITION BY borough, year) AS DOUBLE) AS share FROM (
  SELECT b.borough_name AS borough, CAST(f.crime_date // 100 AS INTEGER) AS year, t.crime_type, count(*) AS incidents
  FROM incident_facts f JOIN dim_borough b ON b.borough_id = f.borough_id
  JOIN dict_crime_type t ON t.crime_type_id = f.crime_type_id GROUP BY 1, 2, 3)
