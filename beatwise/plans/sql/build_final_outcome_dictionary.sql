-- build_final_outcome_dictionary: reference result over the warehouse chain in warehouse.sql.
SELECT final_outcome_id, final_outcome FROM dict_final_outcome
