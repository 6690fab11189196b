SELECT id, ts FROM occurrences WHERE ts >= TIMESTAMP '2025-12-15 12:00:00'
