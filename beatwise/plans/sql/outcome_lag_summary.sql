-- outcome_lag_summary: reference result over the warehouse chain in warehouse.sql.
SELECT b.borough_name AS borough, CAST(c.crime_date // 100 AS INTEGER) AS year, c.type_cat,
       count(*) AS incidents, count(c.months_between) AS with_outcome, avg(c.months_between) AS mean_months,
       CAST(quantile_disc(c.months_between, 0.5) AS INTEGER) AS median_months, CAST(max(c.months_between) AS INTEGER) AS max_months,
       count(*) FILTER (WHERE c.months_between < 0) AS negative_lags
FROM categorised c JOIN dim_borough b ON b.borough_id = c.borough_id GROUP BY 1, 2, 3
