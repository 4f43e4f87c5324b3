-- Every record with its ten leniently decoded fields.
WITH {readings}
SELECT * FROM lenient_readings
