-- final_outcome_category: reference result over the warehouse chain in warehouse.sql.
SELECT final_outcome_id, final_outcome,
       CASE final_cat WHEN 'No Consequence' THEN 1 WHEN 'Penalty Issued' THEN 2 ELSE 3 END AS final_cat_id, final_cat FROM final_cat
