SELECT strftime(ts, '%Y-W%U') AS week, count(*)::BIGINT AS cnt FROM occurrences
WHERE ts >= TIMESTAMP '2025-10-22 12:00:00' GROUP BY 1
