-- stage_outcome_feed: reference result over the warehouse chain in warehouse.sql.
SELECT source, crime_id, month, month_key, month_key IS NOT NULL AS month_valid, outcome_type, published FROM staged_outcomes
