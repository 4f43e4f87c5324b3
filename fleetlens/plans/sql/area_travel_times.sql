-- Successive times of a unit inside either of two watch areas: first only in one, then only in the other.
WITH {readings},
timed AS (
  SELECT id, latitude, longitude, TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM lenient_readings
  WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND id IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
),
inside AS (
  SELECT DISTINCT a.area_id, r.id, r.t
  FROM timed r JOIN watch_areas a ON a.min_lat < a.max_lat AND a.min_lon < a.max_lon
   AND r.latitude > a.min_lat AND r.latitude < a.max_lat AND r.longitude > a.min_lon AND r.longitude < a.max_lon
  WHERE r.t IS NOT NULL
),
paired AS (
  SELECT i.id, a.area_id AS a, b.area_id AS b, i.t, bool_or(i.area_id = a.area_id) AS in_a, bool_or(i.area_id = b.area_id) AS in_b
  FROM inside i JOIN watch_areas a ON true JOIN watch_areas b ON a.area_id <> b.area_id AND i.area_id IN (a.area_id, b.area_id)
  GROUP BY ALL
),
steps AS (
  SELECT *, lead(t) OVER w AS next_t, lead(in_a) OVER w AS next_a, lead(in_b) OVER w AS next_b
  FROM paired WINDOW w AS (PARTITION BY id, a, b ORDER BY t)
),
journeys AS (SELECT id, a, b, CAST(epoch(next_t) - epoch(t) AS BIGINT) AS s FROM steps WHERE in_a AND NOT in_b AND next_b AND NOT next_a)
SELECT id, a AS from_area_id, b AS to_area_id, count(*) AS journeys, min(s) AS min_s, list_sort(list(s))[(count(*) + 1) // 2] AS median_s
FROM journeys GROUP BY ALL
