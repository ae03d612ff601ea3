-- first_outcome_category: reference result over the warehouse chain in warehouse.sql.
SELECT first_outcome_id, first_outcome,
       CASE first_cat WHEN 'No Consequence' THEN 1 WHEN 'Penalty Issued' THEN 2 ELSE 3 END AS first_cat_id, first_cat FROM first_cat
