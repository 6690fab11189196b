WITH ranked AS (SELECT file, total, latest,
    row_number() OVER (ORDER BY latest DESC, total DESC, file) AS rnk
  FROM (SELECT file, count(*)::BIGINT AS total, max(ts) AS latest FROM occurrences
        WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' AND file IS NOT NULL AND file <> '' GROUP BY file)),
sev AS (SELECT file, map(list(severity ORDER BY severity), list(cnt ORDER BY severity)) AS by_severity
  FROM (SELECT file, severity, count(*)::BIGINT AS cnt FROM occurrences WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' GROUP BY file, severity) GROUP BY file),
d AS (SELECT DISTINCT file, message FROM occurrences WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' AND message IS NOT NULL),
smp AS (SELECT file, string_agg(CASE WHEN length(message) > 120 THEN substring(message, 1, 120) || '...' ELSE message END, chr(10) ORDER BY message) AS samples
  FROM (SELECT file, message, row_number() OVER (PARTITION BY file ORDER BY message) AS pos FROM d) WHERE pos <= 5 GROUP BY file)
SELECT rnk::INT AS rank, ranked.file, total, by_severity, latest, coalesce(samples, '') AS samples
FROM ranked JOIN sev USING (file) LEFT JOIN smp USING (file) WHERE rnk <= 10
