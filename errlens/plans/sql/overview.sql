SELECT count(*)::BIGINT AS total, count(*) FILTER (WHERE analyzed)::BIGINT AS analyzed,
  count(*) FILTER (WHERE NOT analyzed)::BIGINT AS unanalyzed,
  count(DISTINCT nullif(file, ''))::BIGINT AS files, count(DISTINCT nullif(code, ''))::BIGINT AS codes FROM occurrences
