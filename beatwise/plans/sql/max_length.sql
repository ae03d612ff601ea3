-- max_length: reference result over the warehouse chain in warehouse.sql.
SELECT 'street_crimes' AS table_name, 'crime_id' AS column_name, CAST(max(length(rtrim("crime_id"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'month' AS column_name, CAST(max(length(rtrim("month"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'reported_by' AS column_name, CAST(max(length(rtrim("reported_by"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'falls_within' AS column_name, CAST(max(length(rtrim("falls_within"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'location' AS column_name, CAST(max(length(rtrim("location"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'lsoa_code' AS column_name, CAST(max(length(rtrim("lsoa_code"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'lsoa_name' AS column_name, CAST(max(length(rtrim("lsoa_name"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'crime_type' AS column_name, CAST(max(length(rtrim("crime_type"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'last_outcome' AS column_name, CAST(max(length(rtrim("last_outcome"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'context' AS column_name, CAST(max(length(rtrim("context"))) AS INTEGER) AS max_length FROM street_crimes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'crime_id' AS column_name, CAST(max(length(rtrim("crime_id"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'month' AS column_name, CAST(max(length(rtrim("month"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'reported_by' AS column_name, CAST(max(length(rtrim("reported_by"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'falls_within' AS column_name, CAST(max(length(rtrim("falls_within"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'location' AS column_name, CAST(max(length(rtrim("location"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'lsoa_code' AS column_name, CAST(max(length(rtrim("lsoa_code"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'lsoa_name' AS column_name, CAST(max(length(rtrim("lsoa_name"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'outcome_type' AS column_name, CAST(max(length(rtrim("outcome_type"))) AS INTEGER) AS max_length FROM crime_outcomes
UNION ALL
SELECT 'lsoa_areas' AS table_name, 'lsoa_code' AS column_name, CAST(max(length(rtrim("lsoa_code"))) AS INTEGER) AS max_length FROM lsoa_areas
UNION ALL
SELECT 'lsoa_areas' AS table_name, 'lsoa_name' AS column_name, CAST(max(length(rtrim("lsoa_name"))) AS INTEGER) AS max_length FROM lsoa_areas
UNION ALL
SELECT 'boroughs' AS table_name, 'borough_name' AS column_name, CAST(max(length(rtrim("borough_name"))) AS INTEGER) AS max_length FROM boroughs
UNION ALL
SELECT 'borough_population' AS table_name, 'bor_name' AS column_name, CAST(max(length(rtrim("bor_name"))) AS INTEGER) AS max_length FROM borough_population
UNION ALL
SELECT 'grid_weather' AS table_name, 'period' AS column_name, CAST(max(length(rtrim("period"))) AS INTEGER) AS max_length FROM grid_weather
UNION ALL
SELECT 'grid_weather' AS table_name, 'variable' AS column_name, CAST(max(length(rtrim("variable"))) AS INTEGER) AS max_length FROM grid_weather
UNION ALL
SELECT 'grid_weather' AS table_name, 'value' AS column_name, CAST(max(length(rtrim("value"))) AS INTEGER) AS max_length FROM grid_weather
