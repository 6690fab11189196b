SELECT o.fingerprint, count(*)::BIGINT AS cnt, max(o.ts) AS latest,
  bool_or(t.fingerprint IS NOT NULL) AS known, any_value(t.file) AS file
FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint
WHERE NOT o.analyzed AND o.fingerprint IS NOT NULL AND NOT coalesce(t.ignored, false) GROUP BY o.fingerprint
