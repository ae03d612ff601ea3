-- load_warehouse: reference result over the warehouse chain in warehouse.sql.
SELECT 'dim_borough' AS table_name, count(*) AS row_count FROM dim_borough
UNION ALL SELECT 'dim_geog', count(*) FROM dim_geog
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_population', count(*) FROM dim_population
UNION ALL SELECT 'dim_weather', count(*) FROM dim_weather
UNION ALL SELECT 'dict_crime_type', count(*) FROM dict_crime_type
UNION ALL SELECT 'dict_first_outcome', count(*) FROM dict_first_outcome
UNION ALL SELECT 'dict_final_outcome', count(*) FROM dict_final_outcome
UNION ALL SELECT 'dim_crime', count(*) FROM dim_crime
UNION ALL SELECT 'fact_crime', count(*) FROM incident_facts
UNION ALL SELECT 'quarantine_ids', count(*) FROM quarantine_ids
