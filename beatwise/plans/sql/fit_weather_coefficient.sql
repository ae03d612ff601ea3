-- fit_weather_coefficient: reference result over the warehouse chain in warehouse.sql.
SELECT k, terms, sqrt(sse / terms) AS rmse FROM (
  SELECT s.k, count(*) AS terms, sum(power(t.r * (1 + s.k * t.w) - t.y, 2)) AS sse
  FROM (SELECT r, y, w FROM (
      SELECT (d_temp + d_rain + d_sun) / 3 AS w,
             unnest([last_theft, last_violent, last_asb, last_other]) AS r,
             unnest([next_theft, next_violent, next_asb, next_other]) AS y
      FROM forecast_pairs) WHERE r IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL) t,
       (SELECT sum(r * w * (y - r)) / NULLIF(sum(r * w * r * w), 0) AS k FROM (SELECT r, y, w FROM (
      SELECT (d_temp + d_rain + d_sun) / 3 AS w,
             unnest([last_theft, last_violent, last_asb, last_other]) AS r,
             unnest([next_theft, next_violent, next_asb, next_other]) AS y
      FROM forecast_pairs) WHERE r IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL)) s
  GROUP BY s.k)
