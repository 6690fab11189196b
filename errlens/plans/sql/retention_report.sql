SELECT (total - young)::BIGINT AS deleted_by_age,
  greatest(young - 10000, 0)::BIGINT AS deleted_by_count,
  (total - young + greatest(young - 10000, 0))::BIGINT AS deleted_rows,
  (young - greatest(young - 10000, 0))::BIGINT AS kept_rows
FROM (SELECT count(*) AS total, count(*) FILTER (WHERE ts >= TIMESTAMP '2025-12-15 12:00:00') AS young FROM occurrences)
