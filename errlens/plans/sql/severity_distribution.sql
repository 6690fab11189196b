SELECT severity, count(*)::BIGINT AS cnt FROM occurrences WHERE ts >= TIMESTAMP '2025-12-15 12:00:00' GROUP BY severity
