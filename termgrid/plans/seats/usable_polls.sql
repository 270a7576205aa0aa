SELECT DISTINCT * FROM seat_polls WHERE capacity IS NOT NULL AND actual IS NOT NULL
