-- Each lenient reading paired with every usable watch area strictly containing it.
WITH {readings},
areas AS (
  SELECT * FROM watch_areas
  WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL AND max_lon IS NOT NULL
    AND isfinite(min_lat) AND isfinite(max_lat) AND isfinite(min_lon) AND isfinite(max_lon)
    AND min_lat < max_lat AND min_lon < max_lon
)
SELECT a.area_id, r.partition, r."offset", r.ingest_ts, r.id, r.speed_kmh
FROM lenient_readings r JOIN areas a ON r.latitude > a.min_lat AND r.latitude < a.max_lat AND r.longitude > a.min_lon AND r.longitude < a.max_lon
