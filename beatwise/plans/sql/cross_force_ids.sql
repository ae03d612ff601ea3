-- cross_force_ids: reference result over the warehouse chain in warehouse.sql.
SELECT crime_id, count(DISTINCT trim(reported_by)) AS forces, count(*) AS rows,
       list_sort(list(DISTINCT trim(reported_by))) AS force_list
FROM street_crimes WHERE crime_id IS NOT NULL GROUP BY crime_id HAVING count(DISTINCT trim(reported_by)) > 1
