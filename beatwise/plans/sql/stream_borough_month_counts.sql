-- stream_borough_month_counts: reference result over the warehouse chain in warehouse.sql.
SELECT g.borough_id, i.crime_date, count(*) AS incidents
FROM incidents_all i JOIN dim_geog g ON g.lsoa_code = i.lsoa_code
WHERE i.crime_date IN (SELECT date_key FROM dim_date)
GROUP BY 1, 2
