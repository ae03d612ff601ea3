-- build_dim_borough: reference result over the warehouse chain in warehouse.sql.
SELECT * FROM dim_borough
