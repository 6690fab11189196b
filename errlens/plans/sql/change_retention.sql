SELECT id FROM occurrences WHERE ts >= TIMESTAMP '2025-12-31 12:00:00'
