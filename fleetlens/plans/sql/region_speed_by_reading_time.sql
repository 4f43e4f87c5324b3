-- As region_speed_stats, windowed on the device timestamp text read as UTC.
WITH {readings},
timed AS (
  SELECT *, TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS device_ts FROM lenient_readings
  WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
kept AS (SELECT r.* FROM timed r, test_box b WHERE r.device_ts IS NOT NULL AND r.speed_kmh <= 120 AND r.latitude > b.min_lat AND r.latitude < b.max_lat AND r.longitude > b.min_lon AND r.longitude < b.max_lon)
SELECT make_timestamp(CAST(floor(epoch_us(device_ts) / 10000000) AS BIGINT) * 10000000) AS start,
       make_timestamp(CAST(floor(epoch_us(device_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end",
       CASE WHEN count(TRY_CAST(speed_kmh AS DECIMAL(18,6))) = count(speed_kmh) THEN CAST(sum(TRY_CAST(speed_kmh AS DECIMAL(18,6))) AS DOUBLE) / count(speed_kmh) ELSE avg(speed_kmh) END AS mean_speed, CASE WHEN isnan(max(speed_kmh)) THEN CAST('NaN' AS DOUBLE) ELSE min(speed_kmh) END AS min_speed, max(speed_kmh) AS max_speed, count(speed_kmh) AS count_speed
FROM kept GROUP BY 1, 2
