-- check_foreign_keys: reference result over the warehouse chain in warehouse.sql.
SELECT 'fact_crime.weather_id' AS relation, CAST(weather_id AS VARCHAR) AS key_value, count(*) AS child_rows
FROM incident_facts WHERE weather_id NOT IN (SELECT weather_id FROM dim_weather) GROUP BY 1, 2
UNION ALL
SELECT 'fact_crime.pop_id', CAST(pop_id AS VARCHAR), count(*) FROM incident_facts
WHERE pop_id NOT IN (SELECT pop_id FROM dim_population) GROUP BY 1, 2
