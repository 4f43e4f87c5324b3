-- Median speed per cell and quarter of an hour against the 85th percentile of all the cell's speeds.
WITH {readings},
cells AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 900000000) AS BIGINT) * 900000000) AS start,
         CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS latitude,
         CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS longitude, speed_kmh
  FROM lenient_readings WHERE speed_kmh <= 120 AND latitude IS NOT NULL AND longitude IS NOT NULL
),
free AS (SELECT latitude, longitude, list_sort(list(speed_kmh))[CAST(ceil(count(*) * 85 / 100) AS BIGINT)] AS free_speed FROM cells GROUP BY ALL),
medians AS (
  SELECT start, latitude, longitude, count(*) AS readings, list_sort(list(speed_kmh))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_speed
  FROM cells GROUP BY ALL
)
SELECT start, start + INTERVAL 15 MINUTE AS "end", latitude, longitude, readings, median_speed, free_speed,
       CASE WHEN free_speed > 0 THEN median_speed / free_speed END AS flow
FROM medians JOIN free USING (latitude, longitude)
