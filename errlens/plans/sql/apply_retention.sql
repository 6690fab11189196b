SELECT id FROM (SELECT id, row_number() OVER (ORDER BY ts DESC, id DESC) AS r
  FROM occurrences WHERE ts >= TIMESTAMP '2025-12-15 12:00:00') WHERE r <= 10000
