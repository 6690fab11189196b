WITH shown AS (SELECT o.* FROM occurrences o WHERE o.fingerprint IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM error_types t WHERE t.fingerprint = o.fingerprint AND t.ignored)),
steps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY fingerprint ORDER BY ts, id) > INTERVAL 30 MINUTE, true) AS begins FROM shown),
numbered AS (SELECT *, sum(begins::int) OVER (PARTITION BY fingerprint ORDER BY ts, id) AS incident FROM steps),
incidents AS (SELECT fingerprint, min(ts) AS started, max(ts) AS ended, count(*) AS occurrences,
                     count(*) FILTER (NOT analyzed) AS unanalyzed FROM numbered GROUP BY fingerprint, incident)
SELECT *, date_sub('second', lag(ended) OVER (PARTITION BY fingerprint ORDER BY started), started) AS quiet_seconds FROM incidents
