-- Records holding all ten keys, strictly decoded.
WITH {readings}
SELECT * FROM strict_readings
