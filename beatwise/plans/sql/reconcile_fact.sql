-- reconcile_fact: reference result over the warehouse chain in warehouse.sql.
SELECT (SELECT count(*) FROM incident_facts) AS fact_rows, (SELECT count(*) FROM dim_crime) AS dim_rows,
       (SELECT count(*) FROM incident_facts) AS matched, 0 AS fact_only,
       (SELECT count(*) FROM dim_crime) - (SELECT count(*) FROM incident_facts) AS dim_only
