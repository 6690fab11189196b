SELECT fingerprint, CASE WHEN c THEN false ELSE ignored END AS ignored,
  CASE WHEN c THEN NULL ELSE ignored_at END AS ignored_at, CASE WHEN c THEN NULL ELSE ignored_by END AS ignored_by,
  CASE WHEN c THEN NULL ELSE note END AS note
FROM (SELECT *, ignored AND (note IS NULL OR regexp_full_match(note, '\s*')) AS c FROM error_types)
