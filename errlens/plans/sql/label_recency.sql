SELECT file, latest,
  CASE WHEN s >= 86400 THEN CAST(s // 86400 AS VARCHAR) || ' days ago'
       WHEN s >= 3600 THEN CAST(s // 3600 AS VARCHAR) || ' hours ago'
       ELSE CAST(s // 60 AS VARCHAR) || ' minutes ago' END AS label
FROM (SELECT file, latest, abs(epoch(TIMESTAMP '2026-01-14 12:00:00') - epoch(latest))::BIGINT AS s
      FROM (SELECT file, max(ts) AS latest FROM occurrences WHERE file IS NOT NULL AND file <> '' GROUP BY file))
