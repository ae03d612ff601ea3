-- join_fanout: reference result over the warehouse chain in warehouse.sql.
SELECT s.crime_id, CASE WHEN s.crime_id IS NULL THEN 0 ELSE count(s.crime_id) END AS n
FROM street_crimes s LEFT JOIN crime_outcomes o ON o.crime_id = s.crime_id
GROUP BY s.crime_id HAVING CASE WHEN s.crime_id IS NULL THEN 0 ELSE count(s.crime_id) END <> 1
