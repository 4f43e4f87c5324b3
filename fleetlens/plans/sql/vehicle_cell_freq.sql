-- Strict readings per exact id, 30 s window and 2-decimal cell (ties toward +inf).
WITH {readings},
cells AS (SELECT ingest_ts, id, floor(latitude * 100.0 + 0.5) / 100.0 AS latitude, floor(longitude * 100.0 + 0.5) / 100.0 AS longitude FROM strict_readings)
SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 30000000) AS BIGINT) * 30000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 30000000) AS BIGINT) * 30000000) + INTERVAL 30 SECOND AS "end", id, latitude, longitude, count(*) AS freq
FROM cells GROUP BY 1, 2, 3, 4, 5
