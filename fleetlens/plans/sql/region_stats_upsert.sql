-- New area statistics written over region_stats_prior, keyed on the window.
WITH {readings},
kept AS (SELECT r.* FROM lenient_readings r, test_box b WHERE r.speed_kmh <= 120 AND r.latitude > b.min_lat AND r.latitude < b.max_lat AND r.longitude > b.min_lon AND r.longitude < b.max_lon),
new_rows AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end",
         CASE WHEN count(TRY_CAST(speed_kmh AS DECIMAL(18,6))) = count(speed_kmh) THEN CAST(sum(TRY_CAST(speed_kmh AS DECIMAL(18,6))) AS DOUBLE) / count(speed_kmh) ELSE avg(speed_kmh) END AS mean_speed, CASE WHEN isnan(max(speed_kmh)) THEN CAST('NaN' AS DOUBLE) ELSE min(speed_kmh) END AS min_speed, max(speed_kmh) AS max_speed, count(speed_kmh) AS count_speed
  FROM kept GROUP BY 1, 2
),
prior AS (SELECT timezone('UTC', start) AS start, timezone('UTC', "end") AS "end", mean_speed, min_speed, max_speed, count_speed FROM region_stats_prior)
SELECT * FROM new_rows
UNION ALL
SELECT p.* FROM prior p ANTI JOIN new_rows n ON p.start = n.start AND p."end" = n."end"
