SELECT fingerprint,
  CASE WHEN c THEN true ELSE ignored END AS ignored,
  CASE WHEN c THEN TIMESTAMP '2026-01-14 12:00:00' ELSE ignored_at END AS ignored_at,
  CASE WHEN c THEN 6::BIGINT ELSE ignored_by END AS ignored_by,
  CASE WHEN c THEN 'bulk: chat module' ELSE note END AS note
FROM (SELECT *, coalesce(contains(file, '/Chat/'), false) AS c FROM error_types)
