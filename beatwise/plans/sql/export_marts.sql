-- export_marts: reference result over the warehouse chain in warehouse.sql.
SELECT 'police_efficiency' AS mart, count(*) AS row_count,
       ['Borough', 'Year', 'Month', 'Warning Ratio', 'Penalty Ratio', 'Crime Count per 1000pop',
        'Temp (C)', 'Rainfall (mm)', 'Sunlight Hours'] AS headers
FROM police_efficiency
UNION ALL
SELECT 'weather_trend', count(*),
       ['Borough', 'Year', 'Month', 'Theft Count per 1000pop', 'Violent Count per 1000pop',
        'Anti-social Count per 1000pop', 'Other Count per 1000pop', 'Temp (C)', 'Rainfall (mm)', 'Sunlight Hours']
FROM weather_trend
