-- Each unit's latest reading with a fix, by device time, record time, partition and offset.
WITH {readings},
timed AS (
  SELECT *, TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS reading_time FROM lenient_readings
  WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND id IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
)
SELECT id, reading_time, ingest_ts, partition, "offset", latitude, longitude, speed_kmh
FROM timed WHERE reading_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY reading_time DESC, ingest_ts DESC, partition DESC, "offset" DESC) = 1
