-- Stored area statistics against those of the topic archive, window by window.
WITH {readings},
kept AS (SELECT r.* FROM lenient_readings r, test_box b WHERE r.speed_kmh <= 120 AND r.latitude > b.min_lat AND r.latitude < b.max_lat AND r.longitude > b.min_lon AND r.longitude < b.max_lon),
true_rows AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS start, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) + INTERVAL 10 SECOND AS "end",
         avg(speed_kmh) AS mean_speed, min(speed_kmh) AS min_speed, max(speed_kmh) AS max_speed, count(speed_kmh) AS count_speed
  FROM kept GROUP BY 1, 2
),
prior AS (SELECT timezone('UTC', start) AS start, timezone('UTC', "end") AS "end", mean_speed, min_speed, max_speed, count_speed FROM region_stats_prior),
span AS (SELECT timezone('UTC', min("timestamp")) AS earliest, timezone('UTC', max("timestamp")) AS latest FROM vehicle_messages)
SELECT COALESCE(p.start, t.start) AS start, COALESCE(p."end", t."end") AS "end",
       CASE WHEN p.start IS NULL THEN 'missing'
            WHEN t.start IS NULL THEN CASE WHEN earliest IS NULL OR p."end" <= earliest OR p.start > latest THEN 'uncovered' ELSE 'extra' END
            WHEN p.count_speed = t.count_speed AND p.min_speed = t.min_speed AND p.max_speed = t.max_speed AND NOT isnan(p.min_speed)
             AND NOT isnan(p.max_speed) AND NOT isnan(p.mean_speed) AND abs(p.mean_speed - t.mean_speed) <= 0.000001 THEN 'equal'
            ELSE 'different' END AS status,
       p.count_speed AS stored_count, t.count_speed AS true_count
FROM prior p FULL JOIN true_rows t ON p.start = t.start AND p."end" = t."end" CROSS JOIN span
