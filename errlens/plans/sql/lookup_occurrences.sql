SELECT o.id, o.ts, o.severity, o.message, o.code, coalesce(t.ignored, false) AS error_ignored
FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint WHERE o.id IN (SELECT id FROM requests)
