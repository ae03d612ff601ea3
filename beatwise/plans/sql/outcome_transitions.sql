-- outcome_transitions: reference result over the warehouse chain in warehouse.sql.
SELECT year, first_outcome, final_outcome, incidents,
       incidents / CAST(sum(incidents) OVER (PARTITION BY year, first_outcome) AS DOUBLE) AS share
FROM (
  SELECT CAST(f.crime_date // 100 AS INTEGER) AS year, a.first_outcome, z.final_outcome, count(*) AS incidents
  FROM incident_facts f
  JOIN dict_first_outcome a ON a.first_outcome_id = f.first_outcome_id
  JOIN dict_final_outcome z ON z.final_outcome_id = f.final_outcome_id
  GROUP BY 1, 2, 3)
