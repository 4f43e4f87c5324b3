-- Strict readings' 2-decimal cells as LAT LON text.
WITH {readings}
SELECT partition, "offset",
       CAST(floor(latitude * 100.0 + 0.5) / 100.0 AS VARCHAR) || ' ' || CAST(floor(longitude * 100.0 + 0.5) / 100.0 AS VARCHAR) AS cell
FROM strict_readings
