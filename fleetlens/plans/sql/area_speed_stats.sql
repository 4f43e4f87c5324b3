-- Capped speed statistics per usable watch area and 10 s window.
WITH {readings},
areas AS (
  SELECT * FROM watch_areas
  WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL AND max_lon IS NOT NULL
    AND isfinite(min_lat) AND isfinite(max_lat) AND isfinite(min_lon) AND isfinite(max_lon)
    AND min_lat < max_lat AND min_lon < max_lon
),
kept AS (SELECT a.area_id, r.ingest_ts, r.speed_kmh FROM lenient_readings r JOIN areas a ON r.latitude > a.min_lat AND r.latitude < a.max_lat AND r.longitude > a.min_lon AND r.longitude < a.max_lon WHERE r.speed_kmh <= 120)
SELECT area_id, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end",
       CASE WHEN count(TRY_CAST(speed_kmh AS DECIMAL(18,6))) = count(speed_kmh) THEN CAST(sum(TRY_CAST(speed_kmh AS DECIMAL(18,6))) AS DOUBLE) / count(speed_kmh) ELSE avg(speed_kmh) END AS mean_speed, CASE WHEN isnan(max(speed_kmh)) THEN CAST('NaN' AS DOUBLE) ELSE min(speed_kmh) END AS min_speed, max(speed_kmh) AS max_speed, count(speed_kmh) AS count_speed
FROM kept GROUP BY 1, 2, 3
