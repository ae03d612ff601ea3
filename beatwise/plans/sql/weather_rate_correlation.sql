-- weather_rate_correlation: reference result over the warehouse chain in warehouse.sql.
SELECT cat, measure, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(rate) > 0 AND var_pop(x) > 0 THEN corr(rate, x) END AS r FROM (
  SELECT cat, measure, rate, x FROM (
    SELECT 'Theft' AS cat, theft_rate AS rate, temp, rainfall, sun_hours FROM weather_trend
    UNION ALL SELECT 'Violent', violent_rate, temp, rainfall, sun_hours FROM weather_trend
    UNION ALL SELECT 'Antisocial', asb_rate, temp, rainfall, sun_hours FROM weather_trend
    UNION ALL SELECT 'Other', other_rate, temp, rainfall, sun_hours FROM weather_trend) t,
  LATERAL (VALUES ('temp', t.temp), ('rainfall', t.rainfall), ('sun_hours', t.sun_hours)) AS m(measure, x)
  WHERE rate IS NOT NULL AND x IS NOT NULL) GROUP BY 1, 2
