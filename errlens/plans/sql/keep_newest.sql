SELECT id, rank FROM (SELECT id, row_number() OVER (ORDER BY ts DESC, id DESC)::BIGINT AS rank
  FROM occurrences WHERE ts >= TIMESTAMP '2025-12-15 12:00:00') WHERE rank <= 10000
