-- Per unit id and hour: readings, distinct two-decimal cells, share without a fix or with a speed the cap drops.
WITH {readings},
flagged AS (
  SELECT *, latitude IS NULL OR longitude IS NULL OR (latitude = 0.0 AND longitude = 0.0) AS no_fix,
         make_timestamp(CAST(floor(epoch_us(ingest_ts) / 3600000000) AS BIGINT) * 3600000000) AS start
  FROM lenient_readings
)
SELECT start, start + INTERVAL 1 HOUR AS "end", id, count(*) AS readings,
       count(DISTINCT CASE WHEN NOT no_fix THEN [floor(latitude * 100 + 0.5) / 100, floor(longitude * 100 + 0.5) / 100] END) AS distinct_cells,
       count(*) FILTER (no_fix OR speed_kmh IS NULL OR speed_kmh > 120) / count(*) AS faulty_share
FROM flagged GROUP BY start, id
