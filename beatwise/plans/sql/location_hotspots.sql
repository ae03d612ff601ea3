-- location_hotspots: reference result over the warehouse chain in warehouse.sql.
SELECT year, longitude, latitude, location, incidents, rk AS rank FROM (
  SELECT year, longitude, latitude, location, incidents,
         CAST(rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS rk
  FROM (
    SELECT year, longitude, latitude, CAST(sum(n) AS BIGINT) AS incidents, first(location ORDER BY n DESC, location) AS location
    FROM (SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, longitude, latitude, location, count(*) AS n
          FROM clean_street WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2, 3, 4)
    GROUP BY 1, 2, 3))
WHERE rk <= 20
