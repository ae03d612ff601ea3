-- seasonal_asb: reference result over the warehouse chain in warehouse.sql.
SELECT month, (asb_rate - p_asb) / NULLIF(p_asb, 0) AS asb_diff, (rainfall - p_rain) / NULLIF(p_rain, 0) AS rain_diff,
       (temp - p_temp) / NULLIF(p_temp, 0) AS temp_diff, (sun_hours - p_sun) / NULLIF(p_sun, 0) AS sun_diff FROM seasonal_pairs
