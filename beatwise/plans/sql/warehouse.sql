-- Reference definition of the warehouse tables in DuckDB SQL over the six raw
-- extracts (registered as views under their table names).  Every query's reference
-- SQL is this chain of named subqueries followed by its own SELECT.  Generated ids of
-- anti-social behaviour rows differ from the library's, so only queries whose output
-- does not show those ids are compared with it.
WITH
staged_street AS (
  SELECT trim(reported_by) AS source, crime_id, month,
         CAST(CAST(substr(month, 1, 4) AS INTEGER) * 100 + CAST(substr(month, 6, 2) AS INTEGER) AS INTEGER) AS month_key,
         CASE WHEN trim(lsoa_code) = '' THEN NULL ELSE lsoa_code END AS lsoa_code,
         lsoa_name, crime_type,
         CASE WHEN trim(last_outcome) = '' THEN NULL ELSE last_outcome END AS last_outcome,
         location, longitude, latitude,
         CASE WHEN trim(context) = '' THEN NULL ELSE context END AS context,
         published
  FROM street_crimes
  WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
    AND coalesce(trim(crime_type), '') <> ''
    AND coalesce(trim(reported_by), '') <> ''
),
street_ids AS (
  SELECT * REPLACE (coalesce(crime_id, 'asb-' || CAST(row_number() OVER () AS VARCHAR)) AS crime_id)
  FROM staged_street
  WHERE crime_id IS NOT NULL OR lower(trim(crime_type)) = 'anti-social behaviour'
),
clean_street AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, crime_id
      ORDER BY lsoa_code IS NULL, published DESC, month ASC NULLS LAST, lsoa_code ASC NULLS LAST,
               crime_type ASC NULLS LAST, last_outcome ASC NULLS LAST, longitude ASC NULLS LAST,
               latitude ASC NULLS LAST, location ASC NULLS LAST, lsoa_name ASC NULLS LAST, context ASC NULLS LAST
    ) AS rn
    FROM street_ids
  ) WHERE rn = 1 AND lsoa_code IS NOT NULL
),
staged_outcomes AS (
  SELECT trim(reported_by) AS source, crime_id, month,
         CASE WHEN regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(CAST(substr(month, 1, 4) AS INTEGER) * 100 + CAST(substr(month, 6, 2) AS INTEGER) AS INTEGER) END AS month_key,
         outcome_type, published
  FROM crime_outcomes
),
clean_outcomes AS (
  SELECT source, crime_id, month_key, trim(outcome_type) AS outcome_type FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, crime_id
      ORDER BY month_key DESC NULLS LAST, lower(trim(outcome_type)) ASC NULLS LAST, outcome_type ASC NULLS LAST
    ) AS rn
    FROM staged_outcomes
  ) WHERE rn = 1
),
type_spellings AS (
  SELECT lower(trim(crime_type)) AS n, trim(crime_type) AS s, count(*) AS c
  FROM clean_street WHERE trim(crime_type) <> '' GROUP BY 1, 2
),
dict_crime_type AS (
  SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER) AS crime_type_id, s AS crime_type, n
  FROM (SELECT n, s, row_number() OVER (PARTITION BY n ORDER BY c DESC, s) AS rk FROM type_spellings) WHERE rk = 1
),
first_spellings AS (
  SELECT lower(trim(last_outcome)) AS n, trim(last_outcome) AS s, count(*) AS c
  FROM clean_street
  WHERE last_outcome IS NOT NULL AND trim(last_outcome) <> '' AND lower(trim(last_outcome)) <> 'none'
  GROUP BY 1, 2
),
dict_first_outcome AS (
  SELECT 0 AS first_outcome_id, 'None' AS first_outcome, 'none' AS n
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER), s, n
  FROM (SELECT n, s, row_number() OVER (PARTITION BY n ORDER BY c DESC, s) AS rk FROM first_spellings) WHERE rk = 1
),
final_spellings AS (
  SELECT lower(trim(outcome_type)) AS n, trim(outcome_type) AS s, count(*) AS c
  FROM clean_outcomes
  WHERE outcome_type IS NOT NULL AND trim(outcome_type) <> '' AND lower(trim(outcome_type)) <> 'none'
  GROUP BY 1, 2
),
dict_final_outcome AS (
  SELECT 0 AS final_outcome_id, 'None' AS final_outcome, 'none' AS n
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER), s, n
  FROM (SELECT n, s, row_number() OVER (PARTITION BY n ORDER BY c DESC, s) AS rk FROM final_spellings) WHERE rk = 1
),
incidents_all AS (
  SELECT c.source, c.crime_id, t.crime_type_id,
         CAST(coalesce(f1.first_outcome_id, 0) AS INTEGER) AS first_outcome_id,
         CAST(coalesce(f2.final_outcome_id, 0) AS INTEGER) AS final_outcome_id,
         c.month_key AS crime_date, o.month_key AS outcome_date,
         CAST(12 * (o.month_key // 100 - c.month_key // 100) + (o.month_key % 100 - c.month_key % 100) AS INTEGER) AS months_between,
         c.lsoa_code, c.longitude, c.latitude, c.month
  FROM clean_street c
  LEFT JOIN clean_outcomes o ON o.source = c.source AND o.crime_id = c.crime_id
  JOIN dict_crime_type t ON t.n = lower(trim(c.crime_type))
  LEFT JOIN dict_first_outcome f1 ON f1.n = lower(trim(coalesce(c.last_outcome, 'None')))
  LEFT JOIN dict_final_outcome f2 ON f2.n = lower(trim(coalesce(o.outcome_type, 'None')))
),
shared_ids AS (
  SELECT crime_id FROM incidents_all GROUP BY crime_id HAVING count(DISTINCT source) > 1
),
dim_crime AS (
  SELECT * FROM incidents_all WHERE crime_id NOT IN (SELECT crime_id FROM shared_ids)
),
quarantine_ids AS (
  SELECT * FROM incidents_all WHERE crime_id IN (SELECT crime_id FROM shared_ids)
),
dim_borough AS (
  SELECT CAST(borough_id AS SMALLINT) AS borough_id, trim(borough_name) AS borough_name, CAST(grid_id AS BIGINT) AS grid_id
  FROM boroughs
),
dim_geog AS (
  SELECT a.lsoa_code, b.borough_id
  FROM lsoa_areas a
  JOIN dim_borough b ON lower(trim(replace(a.lsoa_name, right(a.lsoa_name, 5), ''))) = lower(trim(b.borough_name))
),
dim_date AS (
  SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month,
         CASE WHEN month(d) IN (3, 4, 5) THEN 'spr' WHEN month(d) IN (6, 7, 8) THEN 'sum'
              WHEN month(d) IN (9, 10, 11) THEN 'aut' ELSE 'win' END AS season
  FROM (SELECT unnest(generate_series(DATE '2012-01-01', DATE '2016-12-01', INTERVAL 1 MONTH)) AS d)
),
population_long AS (
  SELECT trim(bor_name) AS bor_name, 2012 AS year, pop_2012 AS population FROM borough_population WHERE pop_2012 IS NOT NULL
  UNION ALL SELECT trim(bor_name), 2013, pop_2013 FROM borough_population WHERE pop_2013 IS NOT NULL
  UNION ALL SELECT trim(bor_name), 2014, pop_2014 FROM borough_population WHERE pop_2014 IS NOT NULL
  UNION ALL SELECT trim(bor_name), 2015, pop_2015 FROM borough_population WHERE pop_2015 IS NOT NULL
  UNION ALL SELECT trim(bor_name), 2016, pop_2016 FROM borough_population WHERE pop_2016 IS NOT NULL
),
dim_population AS (
  SELECT CAST(CAST(p.year AS VARCHAR) || CAST(b.borough_id AS VARCHAR) AS INTEGER) AS pop_id,
         CAST(p.year AS INTEGER) AS year, b.borough_id, CAST(p.population AS INTEGER) AS population
  FROM population_long p JOIN dim_borough b ON lower(p.bor_name) = lower(b.borough_name)
),
weather_readings AS (
  SELECT DISTINCT TRY_CAST(replace(substr(period, 1, 7), '-', '') AS INTEGER) AS date_key,
         CAST(grid_id AS BIGINT) AS grid_id, variable, TRY_CAST(trim(value) AS DOUBLE) AS value
  FROM grid_weather
  WHERE variable IN ('temperature', 'rainfall', 'sunshine') AND TRY_CAST(trim(value) AS DOUBLE) IS NOT NULL
),
weather_cells AS (
  SELECT date_key, grid_id,
         max(value) FILTER (WHERE variable = 'temperature') AS temp,
         count(*) FILTER (WHERE variable = 'temperature') AS n_temp,
         max(value) FILTER (WHERE variable = 'rainfall') AS rainfall,
         count(*) FILTER (WHERE variable = 'rainfall') AS n_rain,
         max(value) FILTER (WHERE variable = 'sunshine') AS sun_hours,
         count(*) FILTER (WHERE variable = 'sunshine') AS n_sun
  FROM weather_readings WHERE date_key IS NOT NULL GROUP BY 1, 2
),
dim_weather AS (
  SELECT CAST(CAST(date_key AS VARCHAR) || CAST(grid_id AS VARCHAR) AS BIGINT) AS weather_id,
         date_key, grid_id, temp, rainfall, sun_hours
  FROM weather_cells
  WHERE n_temp = 1 AND n_rain = 1 AND n_sun = 1
    AND date_key IN (SELECT date_key FROM dim_date) AND grid_id IN (SELECT grid_id FROM dim_borough)
),
incident_facts AS (
  SELECT d.*, g.borough_id,
         CAST(CAST(d.crime_date AS VARCHAR) || CAST(b.grid_id AS VARCHAR) AS BIGINT) AS weather_id,
         CAST(CAST(d.crime_date // 100 AS VARCHAR) || CAST(g.borough_id AS VARCHAR) AS INTEGER) AS pop_id
  FROM dim_crime d
  JOIN dim_geog g ON g.lsoa_code = d.lsoa_code
  JOIN dim_borough b ON b.borough_id = g.borough_id
  WHERE d.crime_date IN (SELECT date_key FROM dim_date)
),
type_cat AS (
  SELECT crime_type_id, crime_type,
         CASE WHEN n IN ('anti-social behaviour', 'public disorder', 'criminal damage') THEN 'Antisocial'
              WHEN n IN ('violence against the person', 'sexual offences', 'robbery', 'weapons possession', 'violent crime') THEN 'Violent'
              WHEN n IN ('other offences', 'drug offences') THEN 'Other'
              ELSE 'Theft' END AS type_cat
  FROM dict_crime_type
),
first_cat AS (
  SELECT first_outcome_id, first_outcome,
         CASE WHEN n IN ('offender given a caution', 'local resolution', 'offender given a drugs warning') THEN 'Warning'
              WHEN n IN ('none', 'under investigation', 'investigation complete; no suspect identified',
                         'unable to prosecute suspect', 'awaiting court outcome', 'court result unavailable',
                         'formal action not in public interest', 'action taken by another organisation',
                         'defendant found not guilty', 'status update unavailable') THEN 'No Consequence'
              ELSE 'Penalty Issued' END AS first_cat
  FROM dict_first_outcome
),
final_cat AS (
  SELECT final_outcome_id, final_outcome,
         CASE WHEN n IN ('offender given a caution', 'local resolution', 'offender given a drugs warning') THEN 'Warning'
              WHEN n IN ('none', 'under investigation', 'investigation complete; no suspect identified',
                         'unable to prosecute suspect', 'defendant found not guilty',
                         'formal action not in public interest', 'further investigation not in public interest',
                         'court case unable to proceed') THEN 'No Consequence'
              ELSE 'Penalty Issued' END AS final_cat
  FROM dict_final_outcome
),
categorised AS (
  SELECT f.*, t.type_cat, a.first_cat, z.final_cat,
         (a.first_cat = 'Warning' OR (a.first_cat = 'No Consequence' AND z.final_cat = 'Warning')) AS is_warning,
         (a.first_cat = 'Penalty Issued' OR (a.first_cat = 'No Consequence' AND z.final_cat = 'Penalty Issued')) AS is_penalty
  FROM incident_facts f
  JOIN type_cat t ON t.crime_type_id = f.crime_type_id
  JOIN first_cat a ON a.first_outcome_id = f.first_outcome_id
  JOIN final_cat z ON z.final_outcome_id = f.final_outcome_id
),
month_counts AS (
  SELECT c.borough_id, c.crime_date, c.pop_id, c.weather_id, count(*) AS crime_count,
         count(*) FILTER (WHERE is_warning) AS warnings, count(*) FILTER (WHERE is_penalty) AS penalties,
         count(*) FILTER (WHERE type_cat = 'Theft') AS theft_count,
         count(*) FILTER (WHERE type_cat = 'Violent') AS violent_count,
         count(*) FILTER (WHERE type_cat = 'Antisocial') AS asb_count,
         count(*) FILTER (WHERE type_cat = 'Other') AS other_count
  FROM categorised c GROUP BY 1, 2, 3, 4
),
police_efficiency AS (
  SELECT b.borough_name AS borough, CAST(m.crime_date // 100 AS INTEGER) AS year, CAST(m.crime_date % 100 AS INTEGER) AS month,
         m.crime_count,
         m.warnings / CAST(m.crime_count AS DOUBLE) AS warning_ratio,
         m.penalties / CAST(m.crime_count AS DOUBLE) AS penalty_ratio,
         m.crime_count / CAST(NULLIF(p.population, 0) AS DOUBLE) * 1000 AS crimes_per_1000,
         w.temp, w.rainfall, w.sun_hours
  FROM month_counts m
  JOIN dim_population p ON p.pop_id = m.pop_id
  JOIN dim_weather w ON w.weather_id = m.weather_id
  JOIN dim_borough b ON b.borough_id = m.borough_id
),
weather_trend AS (
  SELECT b.borough_name AS borough, CAST(m.crime_date // 100 AS INTEGER) AS year, CAST(m.crime_date % 100 AS INTEGER) AS month,
         m.theft_count / CAST(NULLIF(p.population, 0) AS DOUBLE) * 1000 AS theft_rate,
         m.violent_count / CAST(NULLIF(p.population, 0) AS DOUBLE) * 1000 AS violent_rate,
         m.asb_count / CAST(NULLIF(p.population, 0) AS DOUBLE) * 1000 AS asb_rate,
         m.other_count / CAST(NULLIF(p.population, 0) AS DOUBLE) * 1000 AS other_rate,
         w.temp, w.rainfall, w.sun_hours
  FROM month_counts m
  JOIN dim_population p ON p.pop_id = m.pop_id
  JOIN dim_weather w ON w.weather_id = m.weather_id
  JOIN dim_borough b ON b.borough_id = m.borough_id
),
climatology AS (
  SELECT month, avg(theft_rate) AS theft_rate, avg(violent_rate) AS violent_rate, avg(asb_rate) AS asb_rate,
         avg(other_rate) AS other_rate, avg(temp) AS temp, avg(rainfall) AS rainfall, avg(sun_hours) AS sun_hours
  FROM weather_trend GROUP BY month
),
seasonal_pairs AS (
  SELECT c.*, p.theft_rate AS p_theft, p.violent_rate AS p_violent, p.asb_rate AS p_asb, p.other_rate AS p_other,
         p.temp AS p_temp, p.rainfall AS p_rain, p.sun_hours AS p_sun
  FROM climatology c LEFT JOIN climatology p ON p.month = CASE WHEN c.month = 1 THEN 12 ELSE c.month - 1 END
),
forecast_pairs AS (
  SELECT b.borough, b.year, b.month,
         b.year * 100 + b.month AS base_key, t.year * 100 + t.month AS target_key,
         b.theft_rate AS last_theft, b.violent_rate AS last_violent, b.asb_rate AS last_asb, b.other_rate AS last_other,
         t.theft_rate AS next_theft, t.violent_rate AS next_violent, t.asb_rate AS next_asb, t.other_rate AS next_other,
         (t.temp - b.temp) / NULLIF(b.temp, 0) AS d_temp,
         (t.rainfall - b.rainfall) / NULLIF(b.rainfall, 0) AS d_rain,
         (t.sun_hours - b.sun_hours) / NULLIF(b.sun_hours, 0) AS d_sun
  FROM weather_trend b JOIN weather_trend t ON t.borough = b.borough
   AND t.year * 100 + t.month = CASE WHEN b.month = 12 THEN (b.year + 1) * 100 + 1 ELSE b.year * 100 + b.month + 1 END
),
rate_forecast AS (
  SELECT *, 1 + 0.7530688 * (d_temp + d_rain + d_sun) / 3 AS multiplier FROM forecast_pairs
),
count_changes AS (
  SELECT r.borough, r.base_key, r.target_key,
         (r.last_theft * r.multiplier - r.last_theft) * p.population / 1000 AS theft_change,
         (r.last_violent * r.multiplier - r.last_violent) * p.population / 1000 AS violent_change,
         (r.last_asb * r.multiplier - r.last_asb) * p.population / 1000 AS asb_change,
         (r.last_other * r.multiplier - r.last_other) * p.population / 1000 AS other_change
  FROM rate_forecast r
  JOIN dim_borough b ON b.borough_name = r.borough
  JOIN dim_population p ON p.borough_id = b.borough_id AND p.year = r.year
),
period_counts AS (
  SELECT b.borough_name AS borough, m.crime_date AS date_key,
         NULLIF(sum(m.theft_count), 0) AS theft, NULLIF(sum(m.violent_count), 0) AS violent,
         NULLIF(sum(m.asb_count), 0) AS antisocial, NULLIF(sum(m.other_count), 0) AS other
  FROM month_counts m JOIN dim_borough b ON b.borough_id = m.borough_id GROUP BY 1, 2
),
backtest AS (
  SELECT c.borough, c.base_key, c.target_key, x.cat, x.base_count, x.base_count + x.change AS forecast_count, x.actual_count,
         100 * (x.base_count + x.change - x.actual_count) / CAST(NULLIF(x.actual_count, 0) AS DOUBLE) AS error_pct
  FROM count_changes c
  JOIN period_counts pb ON pb.borough = c.borough AND pb.date_key = c.base_key
  JOIN period_counts pt ON pt.borough = c.borough AND pt.date_key = c.target_key,
  LATERAL (VALUES ('Theft', pb.theft, c.theft_change, pt.theft),
                  ('Violent', pb.violent, c.violent_change, pt.violent),
                  ('Antisocial', pb.antisocial, c.asb_change, pt.antisocial),
                  ('Other', pb.other, c.other_change, pt.other)) AS x(cat, base_count, change, actual_count)
),
inaccuracy AS (
  SELECT borough, base_key, target_key,
         (max(error_pct) FILTER (WHERE cat = 'Theft') + max(error_pct) FILTER (WHERE cat = 'Violent')
          + max(error_pct) FILTER (WHERE cat = 'Antisocial') + max(error_pct) FILTER (WHERE cat = 'Other')) / 4 AS inaccuracy,
         (2 * max(error_pct) FILTER (WHERE cat = 'Theft') + max(error_pct) FILTER (WHERE cat = 'Violent')
          + max(error_pct) FILTER (WHERE cat = 'Antisocial')) / 4 AS inaccuracy_as_written
  FROM backtest GROUP BY 1, 2, 3
),
borough_calendar AS (
  SELECT b.borough_id, b.borough_name AS borough, d.date_key,
         CAST(count(f.crime_id) AS BIGINT) AS incidents
  FROM dim_borough b CROSS JOIN dim_date d
  LEFT JOIN incident_facts f ON f.borough_id = b.borough_id AND f.crime_date = d.date_key
  GROUP BY 1, 2, 3
)
