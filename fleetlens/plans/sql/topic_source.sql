-- One row per record with its raw bytes and record time.
WITH {readings}
SELECT partition, "offset", ingest_ts, value FROM records
