-- weather_trend_long: reference result over the warehouse chain in warehouse.sql.
SELECT borough, year, month, cat, rate, temp, rainfall, sun_hours FROM (
  SELECT borough, year, month, 'Theft' AS cat, theft_rate AS rate, temp, rainfall, sun_hours FROM weather_trend
  UNION ALL SELECT borough, year, month, 'Violent', violent_rate, temp, rainfall, sun_hours FROM weather_trend
  UNION ALL SELECT borough, year, month, 'Antisocial', asb_rate, temp, rainfall, sun_hours FROM weather_trend
  UNION ALL SELECT borough, year, month, 'Other', other_rate, temp, rainfall, sun_hours FROM weather_trend
) WHERE rate IS NOT NULL
