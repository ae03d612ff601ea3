-- forecast_backtest: reference result over the warehouse chain in warehouse.sql.
SELECT borough, cat, base_count, forecast_count, actual_count, error_pct FROM backtest WHERE base_key = 201606 AND target_key = 201607
