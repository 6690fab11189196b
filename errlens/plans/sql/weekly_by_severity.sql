SELECT week, severity, cnt, sum(cnt) OVER (PARTITION BY week)::BIGINT AS week_total
FROM (SELECT strftime(ts, '%Y-W%U') AS week, severity, count(*)::BIGINT AS cnt FROM occurrences
      WHERE ts >= TIMESTAMP '2025-10-22 12:00:00' GROUP BY 1, 2)
