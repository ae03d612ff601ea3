-- approx_top_lsoas: reference result over the warehouse chain in warehouse.sql.
SELECT year, lsoa_code, incidents FROM (
  SELECT CAST(crime_date // 100 AS INTEGER) AS year, lsoa_code, count(*) AS incidents,
         sum(count(*)) OVER (PARTITION BY crime_date // 100) AS total
  FROM incident_facts GROUP BY crime_date // 100, lsoa_code)
WHERE incidents >= 0.01 * total
