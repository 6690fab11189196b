SELECT rnk::INT AS rank, id, severity,
  CASE WHEN length(message) > 100 THEN substring(message, 1, 100) || '...' ELSE message END AS message, file, ts, code
FROM (SELECT *, row_number() OVER (ORDER BY ts DESC, id DESC) AS rnk FROM occurrences
      WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' AND severity IN ('fatal_error', 'parse_error')) WHERE rnk <= 5
