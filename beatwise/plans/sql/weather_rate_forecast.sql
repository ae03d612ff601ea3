-- weather_rate_forecast: reference result over the warehouse chain in warehouse.sql.
SELECT borough, year, month, last_theft, last_violent, last_asb, last_other,
       last_theft * multiplier AS new_theft, last_violent * multiplier AS new_violent,
       last_asb * multiplier AS new_asb, last_other * multiplier AS new_other
FROM rate_forecast WHERE base_key = 201606 AND target_key = 201607
