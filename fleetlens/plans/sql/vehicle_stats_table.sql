-- Per id, the statistics of its latest 10 s window, window not carried.
WITH {readings},
stats AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, id, CASE WHEN isnan(max(speed_kmh)) THEN CAST('NaN' AS DOUBLE) ELSE min(speed_kmh) END AS min_speed, max(speed_kmh) AS max_speed, CASE WHEN count(TRY_CAST(speed_kmh AS DECIMAL(18,6))) = count(speed_kmh) THEN CAST(sum(TRY_CAST(speed_kmh AS DECIMAL(18,6))) AS DOUBLE) / count(speed_kmh) ELSE avg(speed_kmh) END AS mean_speed, count(*) AS count
  FROM strict_readings GROUP BY 1, 2
)
SELECT id, min_speed, max_speed, mean_speed, count FROM stats QUALIFY row_number() OVER (PARTITION BY id ORDER BY start DESC) = 1
