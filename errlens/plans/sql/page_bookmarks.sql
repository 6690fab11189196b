WITH listed AS (SELECT o.ts, o.id, (row_number() OVER (ORDER BY o.ts DESC, o.id DESC) - 1) // 50 + 1 AS page
                FROM occurrences o WHERE NOT EXISTS (SELECT 1 FROM error_types t WHERE t.fingerprint = o.fingerprint AND t.ignored))
SELECT page, count(*) AS rows, arg_max(ts, (ts, id)) AS first_ts, arg_max(id, (ts, id)) AS first_id,
       arg_min(ts, (ts, id)) AS last_ts, arg_min(id, (ts, id)) AS last_id
FROM listed GROUP BY page
