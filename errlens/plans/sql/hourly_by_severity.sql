SELECT hour, severity, cnt, sum(cnt) OVER (PARTITION BY hour)::BIGINT AS hour_total
FROM (SELECT hour(ts)::INT AS hour, severity, count(*)::BIGINT AS cnt FROM occurrences
      WHERE ts >= TIMESTAMP '2026-01-14 00:00:00' AND ts < TIMESTAMP '2026-01-15 00:00:00' GROUP BY 1, 2)
