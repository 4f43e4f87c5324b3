-- The five busiest (10 s window, 3-decimal cell) pairs across all windows.
WITH {readings},
cells AS (SELECT ingest_ts, CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS latitude, CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS longitude FROM lenient_readings WHERE speed_kmh <= 120),
freq AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end", latitude, longitude, count(latitude) AS freq
  FROM cells GROUP BY 1, 2, 3, 4
)
SELECT * FROM freq ORDER BY freq DESC, start ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST LIMIT 5
