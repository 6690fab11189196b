SELECT lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS bucket, coalesce(cnt, 0)::BIGINT AS cnt
FROM range(24) t(h) LEFT JOIN (SELECT hour(ts) AS hh, count(*) AS cnt FROM occurrences
  WHERE ts >= TIMESTAMP '2026-01-14 00:00:00' AND ts < TIMESTAMP '2026-01-15 00:00:00' GROUP BY 1) c ON c.hh = t.h
