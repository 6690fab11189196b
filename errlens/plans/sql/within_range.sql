SELECT id FROM occurrences WHERE ts >= TIMESTAMP '2026-01-12 12:00:00'
