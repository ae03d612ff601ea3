-- key_lookup: reference result over the warehouse chain in warehouse.sql.
SELECT feed, crime_id, month, reported_by, lsoa_code, label, published FROM (
  SELECT 'street' AS feed, crime_id, month, reported_by, lsoa_code, crime_type AS label, published FROM street_crimes
  UNION ALL
  SELECT 'outcome', crime_id, month, reported_by, lsoa_code, outcome_type, published FROM crime_outcomes)
WHERE crime_id = (
  SELECT crime_id FROM (SELECT crime_id FROM street_crimes UNION ALL SELECT crime_id FROM crime_outcomes)
  WHERE crime_id IS NOT NULL GROUP BY crime_id ORDER BY count(*) DESC, crime_id LIMIT 1)
