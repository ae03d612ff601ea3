-- borough_month_anomalies: reference result over the warehouse chain in warehouse.sql.
SELECT borough, date_key, incidents, mean, sd, (incidents - mean) / sd AS z FROM (
  SELECT *, avg(incidents) OVER (PARTITION BY borough_id) AS mean, stddev_samp(incidents) OVER (PARTITION BY borough_id) AS sd
  FROM borough_calendar) WHERE sd > 0 AND abs((incidents - mean) / sd) > 3
