-- row_counts: reference result over the warehouse chain in warehouse.sql.
SELECT 'street_crimes' AS table_name, count(*) AS row_count FROM street_crimes
UNION ALL SELECT 'crime_outcomes', count(*) FROM crime_outcomes
UNION ALL SELECT 'lsoa_areas', count(*) FROM lsoa_areas
UNION ALL SELECT 'boroughs', count(*) FROM boroughs
UNION ALL SELECT 'borough_population', count(*) FROM borough_population
UNION ALL SELECT 'grid_weather', count(*) FROM grid_weather
