-- check_columns: reference result over the warehouse chain in warehouse.sql.
SELECT 'dim_borough' AS table_name, 'grid_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE grid_id IS NULL) AS violations FROM dim_borough
UNION ALL
SELECT 'dim_geog' AS table_name, 'borough_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE borough_id IS NULL) AS violations FROM dim_geog
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'season' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE season IS NULL) AS violations FROM dim_date
UNION ALL
SELECT 'dim_population' AS table_name, 'pop_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE pop_id IS NULL) AS violations FROM dim_population
UNION ALL
SELECT 'dim_population' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_population
UNION ALL
SELECT 'dim_population' AS table_name, 'borough_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE borough_id IS NULL) AS violations FROM dim_population
UNION ALL
SELECT 'dim_population' AS table_name, 'population' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE population IS NULL) AS violations FROM dim_population
UNION ALL
SELECT 'dim_borough' AS table_name, 'borough_name' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(borough_name AS VARCHAR))) > 22) AS violations FROM dim_borough
UNION ALL
SELECT 'dim_geog' AS table_name, 'lsoa_code' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(lsoa_code AS VARCHAR))) > 10) AS violations FROM dim_geog
UNION ALL
SELECT 'fact_crime' AS table_name, 'lsoa_code' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(lsoa_code AS VARCHAR))) > 10) AS violations FROM incident_facts
UNION ALL
SELECT 'dict_crime_type' AS table_name, 'crime_type' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(crime_type AS VARCHAR))) > 50) AS violations FROM dict_crime_type
UNION ALL
SELECT 'dict_first_outcome' AS table_name, 'first_outcome' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(first_outcome AS VARCHAR))) > 256) AS violations FROM dict_first_outcome
UNION ALL
SELECT 'dict_final_outcome' AS table_name, 'final_outcome' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(final_outcome AS VARCHAR))) > 256) AS violations FROM dict_final_outcome
UNION ALL
SELECT 'dim_crime' AS table_name, 'crime_id' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(crime_id AS VARCHAR))) > 64) AS violations FROM dim_crime
UNION ALL
SELECT 'fact_crime' AS table_name, 'crime_id' AS column_name, 'width' AS rule, count(*) FILTER (WHERE length(rtrim(CAST(crime_id AS VARCHAR))) > 64) AS violations FROM incident_facts
UNION ALL
SELECT 'dim_population' AS table_name, 'population' AS column_name, 'range' AS rule, count(*) FILTER (WHERE population < 0 OR population > 2147483647) AS violations FROM dim_population
UNION ALL
SELECT 'dim_borough' AS table_name, 'borough_id' AS column_name, 'range' AS rule, count(*) FILTER (WHERE borough_id < 0 OR borough_id > 255) AS violations FROM dim_borough
UNION ALL
SELECT 'dim_geog' AS table_name, 'borough_id' AS column_name, 'range' AS rule, count(*) FILTER (WHERE borough_id < 0 OR borough_id > 255) AS violations FROM dim_geog
UNION ALL
SELECT 'dim_population' AS table_name, 'borough_id' AS column_name, 'range' AS rule, count(*) FILTER (WHERE borough_id < 0 OR borough_id > 255) AS violations FROM dim_population
