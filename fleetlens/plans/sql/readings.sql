-- Shared DuckDB CTEs over the topic archive `vehicle_messages`: one row per record,
-- message text (the bytes FE and FF, never valid in UTF-8, as U+FFFD), and the lenient and strict readings.
records AS (
  SELECT partition, "offset", timezone('UTC', "timestamp") AS ingest_ts, value
  FROM (SELECT *, row_number() OVER (PARTITION BY partition, "offset") AS copy_no FROM vehicle_messages)
  WHERE copy_no = 1
),
texts AS (
  SELECT partition, "offset", ingest_ts,
         COALESCE(TRY(decode(value)), TRY(decode(unhex(array_to_string(list_transform(
                  range(0, CAST(len(hex(value)) / 2 AS BIGINT)),
                  lambda i: CASE WHEN substr(hex(value), 2 * i + 1, 2) IN ('FE', 'FF') THEN 'EFBFBD'
                                 ELSE substr(hex(value), 2 * i + 1, 2) END), ''))))) AS v
  FROM records
),
objects AS (
  SELECT partition, "offset", ingest_ts, v,
         CASE WHEN json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT' THEN CAST(v AS JSON) END AS j
  FROM texts
),
lenient_readings AS (
  SELECT partition, "offset", ingest_ts,
{lenient_fields}
  FROM objects
),
strict_objects AS (
  SELECT * FROM objects
  WHERE j IS NOT NULL
    AND list_has_all(json_keys(j), ['timestamp', 'id', 'type', 'latitude', 'longitude', 'speed_kmh',
                                    'acceleration', 'distance', 'odometer', 'pos'])
),
strict_readings AS (
  SELECT partition, "offset", ingest_ts,
{strict_fields}
  FROM strict_objects
),
strict_rejected AS (
  SELECT o.partition, o."offset", o.ingest_ts, o.v AS value
  FROM objects o ANTI JOIN strict_objects s ON o.partition = s.partition AND o."offset" = s."offset"
),
test_box AS (
  SELECT min_lat, max_lat, min_lon, max_lon FROM watch_areas WHERE area_id = 101
)
