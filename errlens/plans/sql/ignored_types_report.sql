SELECT row_number() OVER (ORDER BY t.ignored_at DESC NULLS LAST, t.fingerprint)::INT AS rank,
  t.fingerprint, t.note, t.ignored_at, t.ignored_by, coalesce(c.n, 0)::BIGINT AS affected_count
FROM error_types t LEFT JOIN (SELECT fingerprint, count(*) AS n FROM occurrences GROUP BY fingerprint) c
  ON c.fingerprint = t.fingerprint WHERE t.ignored
