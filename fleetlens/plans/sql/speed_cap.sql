-- Lenient readings with speed at most 120 (null speeds dropped).
WITH {readings}
SELECT * FROM lenient_readings WHERE speed_kmh <= 120
