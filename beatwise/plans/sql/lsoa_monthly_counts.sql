-- lsoa_monthly_counts: reference result over the warehouse chain in warehouse.sql.
SELECT lsoa_code, crime_date, type_cat, borough_id, count(*) AS incidents FROM categorised GROUP BY 1, 2, 3, 4
