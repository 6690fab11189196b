WITH d AS (SELECT DISTINCT file, message FROM occurrences
  WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' AND file IS NOT NULL AND file <> '' AND message IS NOT NULL),
r AS (SELECT file, message, row_number() OVER (PARTITION BY file ORDER BY message) AS pos FROM d)
SELECT file, pos::INT AS pos, CASE WHEN length(message) > 120 THEN substring(message, 1, 120) || '...' ELSE message END AS message
FROM r WHERE pos <= 5
