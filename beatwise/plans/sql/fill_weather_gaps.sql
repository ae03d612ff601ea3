, known AS (
  SELECT date_key, grid_id, CASE WHEN n_temp = 1 THEN temp END AS temp, CASE WHEN n_rain = 1 THEN rainfall END AS rainfall,
         CASE WHEN n_sun = 1 THEN sun_hours END AS sun_hours
  FROM weather_cells
),
means AS (
  SELECT date_key, avg(temp) AS temp, avg(rainfall) AS rainfall, avg(sun_hours) AS sun_hours FROM known GROUP BY 1
)
SELECT CAST(CAST(d.date_key AS VARCHAR) || CAST(g.grid_id AS VARCHAR) AS BIGINT) AS weather_id, d.date_key, g.grid_id,
       coalesce(k.temp, m.temp) AS temp, coalesce(k.rainfall, m.rainfall) AS rainfall, coalesce(k.sun_hours, m.sun_hours) AS sun_hours,
       list_filter([CASE WHEN k.temp IS NULL THEN 'temp' END, CASE WHEN k.rainfall IS NULL THEN 'rainfall' END,
                    CASE WHEN k.sun_hours IS NULL THEN 'sun_hours' END], lambda x: x IS NOT NULL) AS filled
FROM dim_date d CROSS JOIN (SELECT DISTINCT grid_id FROM dim_borough) g
LEFT JOIN known k ON k.date_key = d.date_key AND k.grid_id = g.grid_id
LEFT JOIN means m ON m.date_key = d.date_key
