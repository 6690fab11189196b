SELECT o.id, CASE WHEN o.user_id IS NULL OR o.user_id = 0 THEN '-'
  WHEN u.name IS NOT NULL THEN u.name || ' (' || CAST(o.user_id AS VARCHAR) || ')'
  ELSE 'User ' || CAST(o.user_id AS VARCHAR) END AS user_label
FROM occurrences o LEFT JOIN app_users u ON u.user_id = o.user_id
