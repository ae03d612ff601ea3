-- build_crime_type_dictionary: reference result over the warehouse chain in warehouse.sql.
SELECT crime_type_id, crime_type FROM dict_crime_type
