-- One row per record with the value as UTF-8 text.
WITH {readings}
SELECT partition, "offset", v AS value FROM texts
