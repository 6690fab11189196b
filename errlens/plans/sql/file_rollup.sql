WITH r AS (SELECT file, severity, ts FROM occurrences WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' AND file IS NOT NULL AND file <> ''),
s AS (SELECT file, severity, count(*) AS cnt FROM r GROUP BY file, severity)
SELECT f.file, f.total, m.by_severity, f.latest
FROM (SELECT file, count(*)::BIGINT AS total, max(ts) AS latest FROM r GROUP BY file) f
JOIN (SELECT file, map(list(severity ORDER BY severity), list(cnt::BIGINT ORDER BY severity)) AS by_severity FROM s GROUP BY file) m USING (file)
