, burgled AS (
  SELECT row_number() OVER () AS i, longitude, latitude, month_key // 100 * 12 + month_key % 100 AS at
  FROM clean_street
  WHERE lower(trim(crime_type)) = 'break-in' AND longitude IS NOT NULL AND latitude IS NOT NULL
    AND crime_id NOT IN (SELECT crime_id FROM shared_ids)
),
pairs AS (
  SELECT abs(a.at - b.at) AS lag, a.longitude = b.longitude AND a.latitude = b.latitude AS together,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
  FROM burgled a JOIN burgled b ON a.i < b.i
),
banded AS (
  SELECT lag, CASE WHEN together THEN 0 WHEN metres <= 1000 THEN greatest(200, CAST(ceil(metres / 200) AS INTEGER) * 200) END AS max_metres FROM pairs
),
cells AS (
  SELECT CAST(m * 200 AS INTEGER) AS max_metres, CAST(l AS INTEGER) AS lag FROM range(6) a(m), range(13) b(l)
),
counted AS (
  SELECT c.max_metres, c.lag,
         (SELECT count(*) FROM banded p WHERE p.max_metres = c.max_metres AND p.lag = c.lag) AS observed,
         (SELECT count(*) FROM banded p WHERE p.max_metres = c.max_metres) AS of_band,
         (SELECT count(*) FROM banded p WHERE p.lag = c.lag) AS of_lag, (SELECT count(*) FROM banded) AS total
  FROM cells c
)
SELECT max_metres, lag, observed, CAST(of_band AS DOUBLE) * of_lag / nullif(total, 0) AS expected,
       observed / nullif(CAST(of_band AS DOUBLE) * of_lag / nullif(total, 0), 0) AS ratio
FROM counted
