SELECT (rnk - 100)::INT AS rank, id, file FROM (
  SELECT id, file, row_number() OVER (ORDER BY file ASC NULLS FIRST, id DESC) AS rnk FROM occurrences)
WHERE rnk > 100 AND rnk <= 150
