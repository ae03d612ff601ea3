-- build_first_outcome_dictionary: reference result over the warehouse chain in warehouse.sql.
SELECT first_outcome_id, first_outcome FROM dict_first_outcome
