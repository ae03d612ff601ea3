-- crime_count_forecast: reference result over the warehouse chain in warehouse.sql.
SELECT borough, theft_change, violent_change, asb_change, other_change FROM count_changes WHERE base_key = 201606 AND target_key = 201607
