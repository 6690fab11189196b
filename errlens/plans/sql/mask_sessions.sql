SELECT DISTINCT id, CASE WHEN session_id IS NULL THEN NULL
  WHEN length(session_id) > 8 THEN substring(session_id, 1, 4) || repeat('*', length(session_id) - 8) || right(session_id, 4)
  ELSE repeat('*', length(session_id)) END AS session_id FROM requests
