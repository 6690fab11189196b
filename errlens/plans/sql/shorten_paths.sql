SELECT id, CASE WHEN len(string_split(file, '/')) > 2
  THEN '.../' || array_to_string(string_split(file, '/')[-2:], '/') ELSE file END AS file FROM occurrences
