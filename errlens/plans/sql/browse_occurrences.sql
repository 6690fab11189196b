SELECT rnk::INT AS rank, id, CASE WHEN code IS NULL OR code = '' THEN '-' ELSE code END AS code, upper(severity) AS level, coalesce(CASE WHEN length(message) > 100 THEN substring(message, 1, 100) || '...' ELSE message END, '') AS message, CASE WHEN file IS NULL OR file = '' THEN '-' WHEN line IS NULL OR line = 0 THEN file
  ELSE file || ':' || CAST(line AS VARCHAR) END AS location, ts
FROM (SELECT o.*, row_number() OVER (ORDER BY o.ts DESC, o.id DESC) AS rnk FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint
      WHERE NOT coalesce(t.ignored, false) AND o.severity = 'error'
        AND (o.message ILIKE '%not found%' OR o.file ILIKE '%not found%' OR o.code ILIKE '%not found%'))
WHERE rnk <= 50
