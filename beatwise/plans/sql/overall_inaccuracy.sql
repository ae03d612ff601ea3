-- overall_inaccuracy: reference result over the warehouse chain in warehouse.sql.
SELECT avg(inaccuracy) AS mean_inaccuracy, count(inaccuracy) AS boroughs FROM inaccuracy WHERE base_key = 201606 AND target_key = 201607
