SELECT o.id,
  CASE WHEN o.code IS NULL OR o.code = '' THEN '-' ELSE o.code END AS code,
  coalesce(t.ignored, false) AS hidden,
  upper(o.severity) AS level,
  coalesce(CASE WHEN length(o.message) > 100 THEN substring(o.message, 1, 100) || '...' ELSE o.message END, '') AS message,
  CASE WHEN o.file IS NULL OR o.file = '' THEN '-' WHEN o.line IS NULL OR o.line = 0 THEN o.file
    ELSE o.file || ':' || CAST(o.line AS VARCHAR) END AS location
FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint
