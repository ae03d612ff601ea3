-- null_profile: reference result over the warehouse chain in warehouse.sql.
SELECT 'street_crimes' AS table_name, 'crime_id' AS column_name, count(*) FILTER (WHERE "crime_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "crime_id" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE "month" IS NULL) AS null_count,
       count(*) FILTER (WHERE "month" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'reported_by' AS column_name, count(*) FILTER (WHERE "reported_by" IS NULL) AS null_count,
       count(*) FILTER (WHERE "reported_by" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'falls_within' AS column_name, count(*) FILTER (WHERE "falls_within" IS NULL) AS null_count,
       count(*) FILTER (WHERE "falls_within" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS null_count,
       count(*) FILTER (WHERE "longitude" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS null_count,
       count(*) FILTER (WHERE "latitude" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE "location" IS NULL) AS null_count,
       count(*) FILTER (WHERE "location" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'lsoa_code' AS column_name, count(*) FILTER (WHERE "lsoa_code" IS NULL) AS null_count,
       count(*) FILTER (WHERE "lsoa_code" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'lsoa_name' AS column_name, count(*) FILTER (WHERE "lsoa_name" IS NULL) AS null_count,
       count(*) FILTER (WHERE "lsoa_name" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'crime_type' AS column_name, count(*) FILTER (WHERE "crime_type" IS NULL) AS null_count,
       count(*) FILTER (WHERE "crime_type" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'last_outcome' AS column_name, count(*) FILTER (WHERE "last_outcome" IS NULL) AS null_count,
       count(*) FILTER (WHERE "last_outcome" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'context' AS column_name, count(*) FILTER (WHERE "context" IS NULL) AS null_count,
       count(*) FILTER (WHERE "context" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'street_crimes' AS table_name, 'published' AS column_name, count(*) FILTER (WHERE "published" IS NULL) AS null_count,
       count(*) FILTER (WHERE "published" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM street_crimes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'crime_id' AS column_name, count(*) FILTER (WHERE "crime_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "crime_id" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE "month" IS NULL) AS null_count,
       count(*) FILTER (WHERE "month" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'reported_by' AS column_name, count(*) FILTER (WHERE "reported_by" IS NULL) AS null_count,
       count(*) FILTER (WHERE "reported_by" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'falls_within' AS column_name, count(*) FILTER (WHERE "falls_within" IS NULL) AS null_count,
       count(*) FILTER (WHERE "falls_within" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS null_count,
       count(*) FILTER (WHERE "longitude" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS null_count,
       count(*) FILTER (WHERE "latitude" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE "location" IS NULL) AS null_count,
       count(*) FILTER (WHERE "location" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'lsoa_code' AS column_name, count(*) FILTER (WHERE "lsoa_code" IS NULL) AS null_count,
       count(*) FILTER (WHERE "lsoa_code" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'lsoa_name' AS column_name, count(*) FILTER (WHERE "lsoa_name" IS NULL) AS null_count,
       count(*) FILTER (WHERE "lsoa_name" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'outcome_type' AS column_name, count(*) FILTER (WHERE "outcome_type" IS NULL) AS null_count,
       count(*) FILTER (WHERE "outcome_type" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'crime_outcomes' AS table_name, 'published' AS column_name, count(*) FILTER (WHERE "published" IS NULL) AS null_count,
       count(*) FILTER (WHERE "published" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM crime_outcomes
UNION ALL
SELECT 'lsoa_areas' AS table_name, 'lsoa_code' AS column_name, count(*) FILTER (WHERE "lsoa_code" IS NULL) AS null_count,
       count(*) FILTER (WHERE "lsoa_code" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM lsoa_areas
UNION ALL
SELECT 'lsoa_areas' AS table_name, 'lsoa_name' AS column_name, count(*) FILTER (WHERE "lsoa_name" IS NULL) AS null_count,
       count(*) FILTER (WHERE "lsoa_name" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM lsoa_areas
UNION ALL
SELECT 'boroughs' AS table_name, 'borough_id' AS column_name, count(*) FILTER (WHERE "borough_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "borough_id" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM boroughs
UNION ALL
SELECT 'boroughs' AS table_name, 'borough_name' AS column_name, count(*) FILTER (WHERE "borough_name" IS NULL) AS null_count,
       count(*) FILTER (WHERE "borough_name" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM boroughs
UNION ALL
SELECT 'boroughs' AS table_name, 'grid_id' AS column_name, count(*) FILTER (WHERE "grid_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "grid_id" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM boroughs
UNION ALL
SELECT 'borough_population' AS table_name, 'bor_name' AS column_name, count(*) FILTER (WHERE "bor_name" IS NULL) AS null_count,
       count(*) FILTER (WHERE "bor_name" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM borough_population
UNION ALL
SELECT 'borough_population' AS table_name, 'pop_2012' AS column_name, count(*) FILTER (WHERE "pop_2012" IS NULL) AS null_count,
       count(*) FILTER (WHERE "pop_2012" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM borough_population
UNION ALL
SELECT 'borough_population' AS table_name, 'pop_2013' AS column_name, count(*) FILTER (WHERE "pop_2013" IS NULL) AS null_count,
       count(*) FILTER (WHERE "pop_2013" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM borough_population
UNION ALL
SELECT 'borough_population' AS table_name, 'pop_2014' AS column_name, count(*) FILTER (WHERE "pop_2014" IS NULL) AS null_count,
       count(*) FILTER (WHERE "pop_2014" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM borough_population
UNION ALL
SELECT 'borough_population' AS table_name, 'pop_2015' AS column_name, count(*) FILTER (WHERE "pop_2015" IS NULL) AS null_count,
       count(*) FILTER (WHERE "pop_2015" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM borough_population
UNION ALL
SELECT 'borough_population' AS table_name, 'pop_2016' AS column_name, count(*) FILTER (WHERE "pop_2016" IS NULL) AS null_count,
       count(*) FILTER (WHERE "pop_2016" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM borough_population
UNION ALL
SELECT 'grid_weather' AS table_name, 'period' AS column_name, count(*) FILTER (WHERE "period" IS NULL) AS null_count,
       count(*) FILTER (WHERE "period" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM grid_weather
UNION ALL
SELECT 'grid_weather' AS table_name, 'grid_id' AS column_name, count(*) FILTER (WHERE "grid_id" IS NULL) AS null_count,
       count(*) FILTER (WHERE "grid_id" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM grid_weather
UNION ALL
SELECT 'grid_weather' AS table_name, 'variable' AS column_name, count(*) FILTER (WHERE "variable" IS NULL) AS null_count,
       count(*) FILTER (WHERE "variable" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM grid_weather
UNION ALL
SELECT 'grid_weather' AS table_name, 'value' AS column_name, count(*) FILTER (WHERE "value" IS NULL) AS null_count,
       count(*) FILTER (WHERE "value" IS NULL) / CAST(count(*) AS DOUBLE) AS null_share FROM grid_weather
