-- Lenient coordinates rounded to 3 decimals, half away from zero.
WITH {readings}
SELECT partition, "offset", CAST(round(CAST(latitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS latitude, CAST(round(CAST(longitude AS DECIMAL(18,9)), 3) AS DOUBLE) AS longitude FROM lenient_readings
