WITH ranked AS (SELECT file, total, latest,
    row_number() OVER (ORDER BY latest DESC, total DESC, file) AS rnk
  FROM (SELECT file, count(*)::BIGINT AS total, max(ts) AS latest FROM occurrences
        WHERE ts >= TIMESTAMP '2026-01-07 12:00:00' AND file IS NOT NULL AND file <> '' GROUP BY file))
SELECT rnk::INT AS rank, file, regexp_extract(file, '[^/]*$') AS label, total FROM ranked WHERE rnk <= 5
