-- grid_coverage: reference result over the warehouse chain in warehouse.sql.
SELECT 'dim_weather' AS table_name, (SELECT count(*) FROM dim_date) * (SELECT count(DISTINCT grid_id) FROM dim_borough) AS expected,
       (SELECT count(*) FROM dim_weather) AS actual,
       (SELECT count(*) FROM dim_date) * (SELECT count(DISTINCT grid_id) FROM dim_borough) - (SELECT count(*) FROM dim_weather) AS missing
UNION ALL
SELECT 'police_efficiency_mart', (SELECT count(*) FROM dim_date) * (SELECT count(DISTINCT borough_name) FROM dim_borough),
       (SELECT count(*) FROM police_efficiency),
       (SELECT count(*) FROM dim_date) * (SELECT count(DISTINCT borough_name) FROM dim_borough) - (SELECT count(*) FROM police_efficiency)
UNION ALL
SELECT 'weather_trend_mart', (SELECT count(*) FROM dim_date) * (SELECT count(DISTINCT borough_name) FROM dim_borough),
       (SELECT count(*) FROM weather_trend),
       (SELECT count(*) FROM dim_date) * (SELECT count(DISTINCT borough_name) FROM dim_borough) - (SELECT count(*) FROM weather_trend)
