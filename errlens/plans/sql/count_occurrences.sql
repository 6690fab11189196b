SELECT count(*)::BIGINT AS cnt FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint
WHERE NOT coalesce(t.ignored, false) AND NOT o.analyzed
  AND (o.message ILIKE '%database%' OR o.file ILIKE '%database%' OR o.code ILIKE '%database%')
