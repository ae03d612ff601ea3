-- top_lsoas_per_borough: reference result over the warehouse chain in warehouse.sql.
SELECT borough, year, lsoa_code, incidents, rk AS rank, incidents / CAST(total AS DOUBLE) AS share FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY borough, year ORDER BY incidents DESC) AS INTEGER) AS rk,
         sum(incidents) OVER (PARTITION BY borough, year) AS total FROM (
    SELECT b.borough_name AS borough, CAST(f.crime_date // 100 AS INTEGER) AS year, f.lsoa_code, count(*) AS incidents
    FROM incident_facts f JOIN dim_borough b ON b.borough_id = f.borough_id GROUP BY 1, 2, 3)) WHERE rk <= 5
