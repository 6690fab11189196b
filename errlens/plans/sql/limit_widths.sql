SELECT id, CASE WHEN length(message) > 2000 THEN substring(message, 1, 1997) || '...' ELSE message END AS message, CASE WHEN length(file) > 500 THEN substring(file, 1, 497) || '...' ELSE file END AS file, CASE WHEN length(context) > 1000 THEN substring(context, 1, 997) || '...' ELSE context END AS context, CASE WHEN length(code) > 50 THEN substring(code, 1, 47) || '...' ELSE code END AS code FROM occurrences
