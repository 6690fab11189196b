SELECT id, CASE
  WHEN contains(lower(coalesce(message, '')), 'fatal') OR contains(lower(coalesce(message, '')), 'critical') THEN 'fatal_error'
  WHEN contains(lower(coalesce(message, '')), 'error') OR contains(lower(coalesce(message, '')), 'exception')
    OR contains(lower(coalesce(message, '')), 'fail') THEN 'error'
  WHEN contains(lower(coalesce(message, '')), 'warn') OR contains(lower(coalesce(message, '')), 'deprecated') THEN 'warning'
  WHEN contains(lower(coalesce(message, '')), 'notice') OR contains(lower(coalesce(message, '')), 'info') THEN 'notice'
  ELSE 'error' END AS label FROM occurrences
