-- late_arrivals: reference result over the warehouse chain in warehouse.sql.
SELECT pub_month, delay, count(*) AS rows, delay > 2 AS late FROM (
  SELECT CAST(year(published AT TIME ZONE 'UTC') * 100 + month(published AT TIME ZONE 'UTC') AS INTEGER) AS pub_month,
         CAST(12 * (year(published AT TIME ZONE 'UTC') - CAST(substr(month, 1, 4) AS INTEGER))
              + (month(published AT TIME ZONE 'UTC') - CAST(substr(month, 6, 2) AS INTEGER)) AS INTEGER) AS delay
  FROM street_crimes) GROUP BY 1, 2
