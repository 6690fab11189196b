SELECT severity, count(*)::BIGINT AS cnt FROM occurrences GROUP BY severity
