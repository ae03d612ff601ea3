-- forecast_change_extrema: reference result over the warehouse chain in warehouse.sql.
SELECT max(v) AS max_change, min(v) AS min_change FROM (
  SELECT unnest([theft_change, violent_change, asb_change, other_change]) AS v FROM count_changes
  WHERE base_key = 201606 AND target_key = 201607)
