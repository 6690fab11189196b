SELECT o.*, t.stack, coalesce(t.ignored, false) AS error_ignored,
  row_number() OVER (ORDER BY o.ts DESC, o.id DESC)::BIGINT AS rank
FROM occurrences o LEFT JOIN error_types t ON o.fingerprint = t.fingerprint
