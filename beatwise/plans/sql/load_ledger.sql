, street_rows AS (
  SELECT *, row_number() OVER () AS row_id, trim(reported_by) AS source,
         regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND coalesce(trim(crime_type), '') <> ''
           AND coalesce(trim(reported_by), '') <> '' AS valid,
         CASE WHEN trim(lsoa_code) = '' THEN NULL ELSE lsoa_code END AS area,
         CASE WHEN trim(last_outcome) = '' THEN NULL ELSE last_outcome END AS outcome
  FROM street_crimes
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY valid, source, coalesce(crime_id, CAST(row_id AS VARCHAR))
    ORDER BY area IS NULL, published DESC, month NULLS LAST, area NULLS LAST, crime_type NULLS LAST, outcome NULLS LAST
  ) AS place
  FROM street_rows
),
street_fates AS (
  SELECT 'street' AS feed, source,
         CASE WHEN NOT coalesce(valid, false) THEN 'invalid'
              WHEN crime_id IS NULL AND lower(trim(crime_type)) <> 'anti-social behaviour' THEN 'no_id'
              WHEN place > 1 THEN 'superseded'
              WHEN area IS NULL THEN 'unlocated'
              WHEN crime_id IN (SELECT crime_id FROM shared_ids) THEN 'shared_id'
              WHEN area NOT IN (SELECT lsoa_code FROM dim_geog) THEN 'outside_area'
              WHEN CAST(replace(month, '-', '') AS INTEGER) NOT IN (SELECT date_key FROM dim_date) THEN 'outside_calendar'
              ELSE 'loaded' END AS fate
  FROM ranked
),
outcome_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY source, crime_id ORDER BY month_key DESC NULLS LAST, lower(trim(outcome_type)), outcome_type) AS place
  FROM staged_outcomes
),
outcome_fates AS (
  SELECT 'outcome' AS feed, o.source,
         CASE WHEN o.place > 1 THEN 'superseded' WHEN i.crime_id IS NULL THEN 'orphan' ELSE 'attached' END AS fate
  FROM outcome_ranks o LEFT JOIN incidents_all i ON i.source = o.source AND i.crime_id = o.crime_id
)
SELECT feed, source, fate, count(*) AS rows FROM (SELECT * FROM street_fates UNION ALL SELECT * FROM outcome_fates) GROUP BY 1, 2, 3
