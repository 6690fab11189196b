SELECT coalesce(d.day, c.day) AS day, coalesce(c.cnt, 0)::BIGINT AS cnt
FROM (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2026-01-08', DATE '2026-01-14', INTERVAL 1 DAY) g(x)) d
FULL OUTER JOIN (SELECT CAST(ts AS DATE) AS day, count(*) AS cnt FROM occurrences WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' GROUP BY 1) c ON c.day = d.day
