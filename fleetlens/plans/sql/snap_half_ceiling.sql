-- Strict coordinates mapped to floor(x * 100 + 0.5) / 100.
WITH {readings}
SELECT partition, "offset", floor(latitude * 100.0 + 0.5) / 100.0 AS latitude, floor(longitude * 100.0 + 0.5) / 100.0 AS longitude FROM strict_readings
