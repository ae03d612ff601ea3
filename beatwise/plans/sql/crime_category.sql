-- crime_category: reference result over the warehouse chain in warehouse.sql.
SELECT crime_type_id, crime_type,
       CASE type_cat WHEN 'Theft' THEN 1 WHEN 'Violent' THEN 2 WHEN 'Antisocial' THEN 3 ELSE 4 END AS type_cat_id, type_cat FROM type_cat
