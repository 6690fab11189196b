SELECT count(*)::BIGINT AS cnt
FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint
WHERE NOT coalesce(t.ignored, false) AND o.severity = 'error'
  AND (o.message ILIKE '%not found%' OR o.file ILIKE '%not found%' OR o.code ILIKE '%not found%')
