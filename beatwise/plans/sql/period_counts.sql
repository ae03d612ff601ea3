-- period_counts: reference result over the warehouse chain in warehouse.sql.
SELECT borough, theft, violent, antisocial, other FROM period_counts WHERE date_key = 201607
