-- Capped readings per 10 s window and 3-decimal cell (half away from zero); freq counts latitudes.
WITH {readings},
cells AS (SELECT ingest_ts, CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS latitude, CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS longitude FROM lenient_readings WHERE speed_kmh <= 120)
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end", latitude, longitude, count(latitude) AS freq
FROM cells GROUP BY 1, 2, 3, 4
