SELECT fingerprint, CASE WHEN length(file) > 500 THEN '...' || right(file, 497) ELSE file END AS file FROM error_types
