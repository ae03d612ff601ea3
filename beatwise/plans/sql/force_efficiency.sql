-- force_efficiency: reference result over the warehouse chain in warehouse.sql.
SELECT source, CAST(crime_date // 100 AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE is_warning) / CAST(count(*) AS DOUBLE) AS warning_ratio,
       count(*) FILTER (WHERE is_penalty) / CAST(count(*) AS DOUBLE) AS penalty_ratio
FROM categorised GROUP BY 1, 2
