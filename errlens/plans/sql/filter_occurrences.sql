SELECT id FROM occurrences WHERE severity = 'error' AND NOT analyzed
  AND ts >= TIMESTAMP '2026-01-01 00:00:00' AND ts <= TIMESTAMP '2026-01-10 23:59:59'
