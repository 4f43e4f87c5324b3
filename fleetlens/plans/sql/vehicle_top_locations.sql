-- Each vehicle's three busiest 2-decimal cells per 30 s window, ranked.
WITH {readings},
cells AS (SELECT ingest_ts, id, floor(latitude * 100.0 + 0.5) / 100.0 AS latitude, floor(longitude * 100.0 + 0.5) / 100.0 AS longitude FROM strict_readings),
freq AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 30000000) AS BIGINT) * 30000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 30000000) AS BIGINT) * 30000000) + INTERVAL 30 SECOND AS "end", id, latitude, longitude, count(*) AS freq
  FROM cells GROUP BY 1, 2, 3, 4, 5
),
ranked AS (
  SELECT start, "end", id,
         CAST(row_number() OVER (PARTITION BY start, "end", id ORDER BY freq DESC, latitude ASC, longitude ASC) AS BIGINT) AS rank,
         latitude, longitude, freq
  FROM freq
)
SELECT * FROM ranked WHERE rank <= 3
