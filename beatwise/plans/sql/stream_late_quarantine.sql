-- stream_late_quarantine: reference result over the warehouse chain in warehouse.sql.
SELECT crime_id, reported_by, month, published, days_late FROM (
  SELECT *, CAST(floor(epoch_us(published) / 86400000000.0) AS INTEGER)
              - CAST(epoch(CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH) / 86400 AS INTEGER) AS days_late,
         epoch_us(published) - CAST(epoch(CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH) AS BIGINT) * 1000000 AS late_us
  FROM street_crimes) WHERE late_us > 92 * 86400000000
