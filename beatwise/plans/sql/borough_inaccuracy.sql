-- borough_inaccuracy: reference result over the warehouse chain in warehouse.sql.
SELECT borough, inaccuracy FROM inaccuracy WHERE base_key = 201606 AND target_key = 201607
