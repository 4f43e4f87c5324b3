-- Records the strict decoder drops, value as text.
WITH {readings}
SELECT * FROM strict_rejected
