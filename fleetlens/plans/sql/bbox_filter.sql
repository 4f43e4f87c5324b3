-- Lenient readings strictly inside the box of watch area 101.
WITH {readings}
SELECT r.* FROM lenient_readings r, test_box b WHERE r.latitude > b.min_lat AND r.latitude < b.max_lat AND r.longitude > b.min_lon AND r.longitude < b.max_lon
