-- duplicate_profile: reference result over the warehouse chain in warehouse.sql.
SELECT r.reported_by, r.month, r.rows, r.rows - d.distinct_rows AS exact_repeats, r.null_ids,
       coalesce(c.conflicting_ids, 0) AS conflicting_ids, r.unlocated, coalesce(k.kept, 0) AS kept
FROM (SELECT reported_by, month, count(*) AS rows, count(*) FILTER (WHERE crime_id IS NULL) AS null_ids,
             count(*) FILTER (WHERE lsoa_code IS NULL) AS unlocated FROM street_crimes GROUP BY 1, 2) r
JOIN (SELECT reported_by, month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM street_crimes) GROUP BY 1, 2) d
  ON d.reported_by = r.reported_by AND d.month = r.month
LEFT JOIN (SELECT reported_by, month, count(*) AS conflicting_ids FROM (
    SELECT reported_by, month, crime_id FROM (SELECT DISTINCT * FROM street_crimes WHERE crime_id IS NOT NULL)
    GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1, 2) c ON c.reported_by = r.reported_by AND c.month = r.month
LEFT JOIN (SELECT source, month, count(*) AS kept FROM clean_street GROUP BY 1, 2) k
  ON k.source = trim(r.reported_by) AND k.month = r.month
