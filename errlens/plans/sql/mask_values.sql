SELECT DISTINCT id, CASE WHEN session_id IS NULL THEN NULL ELSE
  substring(session_id, 1, p) || repeat('*', length(session_id) - p) END AS session_id
FROM (SELECT *, CASE WHEN length(session_id) <= 3 THEN 0 ELSE least(3, (3 * length(session_id)) // 10) END AS p FROM requests)
