-- outcome_category_matrix: reference result over the warehouse chain in warehouse.sql.
SELECT b.borough_name AS borough, CAST(c.crime_date // 100 AS INTEGER) AS year, c.first_cat, c.final_cat, count(*) AS incidents
FROM categorised c JOIN dim_borough b ON b.borough_id = c.borough_id GROUP BY 1, 2, 3, 4
