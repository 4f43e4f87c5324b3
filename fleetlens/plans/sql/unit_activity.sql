-- Per unit id and hour: readings, distinct 3-decimal cells, no-fix and implausible-speed readings.
WITH {readings},
flagged AS (
  SELECT *,
         latitude IS NULL OR longitude IS NULL OR (latitude = 0.0 AND longitude = 0.0) AS no_fix,
         speed_kmh IS NULL OR speed_kmh < 0.0 OR speed_kmh > 120 AS bad_speed,
         make_timestamp(CAST(floor(epoch_us(ingest_ts) / 3600000000) AS BIGINT) * 3600000000) AS start
  FROM lenient_readings
)
SELECT start, start + INTERVAL 1 HOUR AS "end", id,
       count(*) AS readings,
       count(DISTINCT CASE WHEN NOT no_fix THEN [CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) AS DOUBLE),
                                                 CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) AS DOUBLE)] END) AS cells,
       CAST(sum(CASE WHEN no_fix THEN 1 ELSE 0 END) AS BIGINT) AS no_fix_readings,
       CAST(sum(CASE WHEN bad_speed THEN 1 ELSE 0 END) AS BIGINT) AS bad_speed_readings,
       max(CASE WHEN NOT bad_speed THEN speed_kmh END) AS max_speed
FROM flagged GROUP BY start, id
