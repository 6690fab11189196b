SELECT day, severity, cnt, sum(cnt) OVER (PARTITION BY day)::BIGINT AS day_total
FROM (SELECT CAST(ts AS DATE) AS day, severity, count(*)::BIGINT AS cnt FROM occurrences WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' GROUP BY 1, 2)
