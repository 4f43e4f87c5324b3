-- The five busiest 3-decimal cells of each 10 s window, ranked.
WITH {readings},
cells AS (SELECT ingest_ts, CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS latitude, CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS longitude FROM lenient_readings WHERE speed_kmh <= 120),
freq AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end", latitude, longitude, count(latitude) AS freq
  FROM cells GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT start, "end",
         CAST(row_number() OVER (PARTITION BY start, "end" ORDER BY freq DESC, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS BIGINT) AS rank,
         latitude, longitude, freq
  FROM freq
)
SELECT * FROM ranked WHERE rank <= 5
