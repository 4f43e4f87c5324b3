-- Runs of each unit's successive distinct reading times at which it is inside a watch area.
WITH {readings},
timed AS (
  SELECT id, latitude, longitude, TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM lenient_readings
  WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND id IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
),
times AS (
  SELECT id, t, row_number() OVER (PARTITION BY id ORDER BY t) AS n FROM (SELECT DISTINCT id, t FROM timed WHERE t IS NOT NULL)
),
inside AS (
  SELECT DISTINCT a.area_id, r.id, r.t
  FROM timed r JOIN watch_areas a ON a.min_lat < a.max_lat AND a.min_lon < a.max_lon
   AND r.latitude > a.min_lat AND r.latitude < a.max_lat AND r.longitude > a.min_lon AND r.longitude < a.max_lon
),
placed AS (
  SELECT area_id, i.id, i.t, n - row_number() OVER (PARTITION BY area_id, i.id ORDER BY i.t) AS run
  FROM inside i JOIN times USING (id, t)
)
SELECT area_id, id, min(t) AS start, max(t) AS "end", count(*) AS times FROM placed GROUP BY area_id, id, run
