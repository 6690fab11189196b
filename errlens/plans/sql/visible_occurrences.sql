SELECT o.id, o.fingerprint, coalesce(t.ignored, false) AS error_ignored
FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint WHERE NOT coalesce(t.ignored, false)
