, monthly AS (
  SELECT source, crime_id, month_key, min(lower(trim(outcome_type))) AS outcome_type
  FROM staged_outcomes WHERE month_key IS NOT NULL GROUP BY 1, 2, 3
),
starts AS (
  SELECT *, lag(outcome_type) OVER w IS DISTINCT FROM outcome_type OR lag(month_key) OVER w IS NULL AS begins
  FROM monthly WINDOW w AS (PARTITION BY source, crime_id ORDER BY month_key)
)
SELECT source, crime_id, outcome_type, month_key AS valid_from,
       lead(month_key) OVER w AS valid_to, lead(month_key) OVER w IS NULL AS is_current
FROM starts WHERE begins WINDOW w AS (PARTITION BY source, crime_id ORDER BY month_key)
