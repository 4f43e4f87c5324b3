-- Cells with three times the mean readings of a cell, joined where they touch.
WITH RECURSIVE {readings},
cells AS (
  SELECT CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) * 1000 AS BIGINT) AS y, CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) * 1000 AS BIGINT) AS x, count(*) AS n
  FROM lenient_readings
  WHERE speed_kmh <= 120 AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
  GROUP BY 1, 2
),
busy AS (SELECT * FROM cells WHERE n >= 3 * (SELECT sum(n) / count(*) FROM cells)),
reached AS (
  SELECT y, x, y AS root_y, x AS root_x FROM busy
  UNION
  SELECT b.y, b.x, r.root_y, r.root_x FROM reached r JOIN busy b ON b.y BETWEEN r.y - 1 AND r.y + 1 AND b.x BETWEEN r.x - 1 AND r.x + 1
),
zoned AS (SELECT b.*, r.root FROM busy b JOIN (SELECT y, x, min((root_y, root_x)) AS root FROM reached GROUP BY y, x) r USING (y, x))
SELECT first(y ORDER BY n DESC, y, x) / 1000 AS latitude, first(x ORDER BY n DESC, y, x) / 1000 AS longitude,
       count(*) AS cells, CAST(sum(n) AS BIGINT) AS readings, min(y) / 1000 AS min_lat, max(y) / 1000 AS max_lat, min(x) / 1000 AS min_lon, max(x) / 1000 AS max_lon
FROM zoned GROUP BY root
