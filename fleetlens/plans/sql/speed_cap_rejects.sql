-- Lenient readings the speed cap drops, with the reason.
WITH {readings}
SELECT partition, "offset", ingest_ts, id, speed_kmh,
       CASE WHEN speed_kmh IS NULL THEN 'unknown' ELSE 'over_cap' END AS reason
FROM lenient_readings WHERE speed_kmh IS NULL OR speed_kmh > 120
