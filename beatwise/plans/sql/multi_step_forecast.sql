-- multi_step_forecast: reference result over the warehouse chain in warehouse.sql.
SELECT borough, step, date_key,
       base_theft * f AS theft_rate, base_violent * f AS violent_rate, base_asb * f AS asb_rate, base_other * f AS other_rate
FROM (
  SELECT borough, step, date_key,
         CASE WHEN sum(CASE WHEN mult IS NULL THEN 1 ELSE 0 END) OVER w > 0 THEN NULL ELSE product(mult) OVER w END AS f,
         count(*) OVER w AS present,
         first_value(theft_rate) OVER w AS base_theft, first_value(violent_rate) OVER w AS base_violent,
         first_value(asb_rate) OVER w AS base_asb, first_value(other_rate) OVER w AS base_other
  FROM (
    SELECT *, CASE WHEN step = 0 THEN 1.0 ELSE
             1 + 0.7530688 * ((temp - lag(temp) OVER p) / NULLIF(lag(temp) OVER p, 0)
                              + (rainfall - lag(rainfall) OVER p) / NULLIF(lag(rainfall) OVER p, 0)
                              + (sun_hours - lag(sun_hours) OVER p) / NULLIF(lag(sun_hours) OVER p, 0)) / 3 END AS mult
    FROM (SELECT *, CAST(year * 100 + month AS INTEGER) AS date_key,
                 CAST((year * 12 + month) - (2016 * 12 + 6) AS INTEGER) AS step
          FROM weather_trend)
    WHERE step BETWEEN 0 AND 6
    WINDOW p AS (PARTITION BY borough ORDER BY step)
  )
  WINDOW w AS (PARTITION BY borough ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
WHERE step >= 1 AND present = step + 1
