-- year_over_year_change: reference result over the warehouse chain in warehouse.sql.
SELECT borough, type_cat, year, incidents, previous,
       (incidents - previous) / CAST(NULLIF(previous, 0) AS DOUBLE) AS change FROM (
  SELECT *, lag(incidents) OVER (PARTITION BY borough, type_cat ORDER BY year) AS previous FROM (
    SELECT b.borough_name AS borough, c.type_cat, y.year, CAST(count(x.crime_id) AS BIGINT) AS incidents
    FROM dim_borough b
    CROSS JOIN (VALUES ('Theft'), ('Violent'), ('Antisocial'), ('Other')) AS c(type_cat)
    CROSS JOIN (VALUES (2012), (2013), (2014), (2015), (2016)) AS y(year)
    LEFT JOIN categorised x ON x.borough_id = b.borough_id AND x.type_cat = c.type_cat AND x.crime_date // 100 = y.year
    GROUP BY 1, 2, 3))
