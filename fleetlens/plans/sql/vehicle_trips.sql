-- Each unit's readings by device time, cut where it was silent for more than 300 seconds.
WITH {readings},
timed AS (
  SELECT *, TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM lenient_readings
  WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND id IS NOT NULL
),
marked AS (
  SELECT *, COALESCE(t > lag(t) OVER (PARTITION BY id ORDER BY t) + INTERVAL 300 SECOND, true) AS apart
  FROM timed WHERE t IS NOT NULL
),
numbered AS (
  SELECT *, sum(CAST(apart AS INTEGER)) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS trip FROM marked
)
SELECT id, min(t) AS start, max(t) AS "end", count(*) AS readings, max(odometer) - min(odometer) AS distance_km
FROM numbered GROUP BY id, trip
