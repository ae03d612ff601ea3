-- backtest_all_months: reference result over the warehouse chain in warehouse.sql.
SELECT borough, base_key, target_key, inaccuracy FROM inaccuracy
