-- All three line shapes, first match wins; lines older than 30 days before as_of dropped.
WITH lines AS (SELECT DISTINCT line_id, value FROM log_lines WHERE value <> ''),
matched AS (
    SELECT line_id, 1 AS shape, regexp_extract(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 1, 'i') AS t,
      lower(regexp_extract(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 2, 'i')) || '_' || lower(regexp_extract(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 3, 'i')) AS severity, regexp_extract(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 4, 'i') AS msg,
      nullif(regexp_extract(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 5, 'i'), '') AS file, try_cast(nullif(regexp_extract(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 6, 'i'), '') AS INTEGER) AS line, 'php_error' AS context
    FROM lines WHERE regexp_matches(value, '^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$', 'i')
    UNION ALL
    SELECT line_id, 2 AS shape, regexp_extract(value, '^\[([^\]]+)\]\s+(.+)$', 1) AS t, NULL AS severity, regexp_extract(value, '^\[([^\]]+)\]\s+(.+)$', 2) AS msg,
      NULL::VARCHAR AS file, NULL::INTEGER AS line, 'app' AS context
    FROM lines WHERE regexp_matches(value, '^\[([^\]]+)\]\s+(.+)$')
    UNION ALL
    SELECT line_id, 3 AS shape, regexp_extract(value, '^\[([^\]]+)\]\s*(\w+):\s*(.+)$', 1) AS t, lower(regexp_extract(value, '^\[([^\]]+)\]\s*(\w+):\s*(.+)$', 2)) AS severity, regexp_extract(value, '^\[([^\]]+)\]\s*(\w+):\s*(.+)$', 3) AS msg,
      NULL::VARCHAR AS file, NULL::INTEGER AS line, 'generic' AS context
    FROM lines WHERE regexp_matches(value, '^\[([^\]]+)\]\s*(\w+):\s*(.+)$')),
first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY shape) AS k FROM matched) WHERE k = 1),
parsed AS (
    SELECT line_id, list_filter(list_transform([
      CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN [t[1:4], t[6:7], t[9:10], t[12:13], t[15:16], t[18:19]] END,
      CASE WHEN regexp_full_match(t, '\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2} \S+') THEN [t[8:11], t[4:6], t[1:2], t[13:14], t[16:17], t[19:20]] END,
      CASE WHEN regexp_full_match(t, '\d-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2} \S+') THEN [t[7:10], t[3:5], t[1:1], t[12:13], t[15:16], t[18:19]] END,
      CASE WHEN regexp_full_match(t, '[A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}') THEN ['2026', t[1:3], t[5:6], t[8:9], t[11:12], t[14:15]] END,
      CASE WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}') THEN [t[1:4], t[6:7], t[9:10], t[12:13], t[15:16], t[18:19]] END,
      CASE WHEN regexp_matches(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+') THEN [regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 3), regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 2), regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 1), regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 4), regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 5), regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 6)] END],
      lambda f: CASE WHEN f IS NULL THEN NULL ELSE try_strptime(f[1] || '-' || lpad(coalesce(try_cast(f[2] AS INTEGER),
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(f[2])))::VARCHAR, 2, '0')
        || '-' || lpad(f[3], 2, '0') || ' ' || f[4] || ':' || f[5] || ':' || f[6], '%Y-%m-%d %H:%M:%S') END),
      lambda c: c IS NOT NULL)[1] AS parsed_ts,
      coalesce(severity, CASE
      WHEN contains(lower(msg), 'fatal') OR contains(lower(msg), 'critical') THEN 'fatal_error'
      WHEN contains(lower(msg), 'error') OR contains(lower(msg), 'exception') OR contains(lower(msg), 'fail') THEN 'error'
      WHEN contains(lower(msg), 'warn') OR contains(lower(msg), 'deprecated') THEN 'warning'
      WHEN contains(lower(msg), 'notice') OR contains(lower(msg), 'info') THEN 'notice'
      ELSE 'error' END) AS severity, msg AS message, file, line, context
    FROM first),
recs AS (
    SELECT line_id, coalesce(parsed_ts, TIMESTAMP '2026-01-14 12:00:00') AS ts, parsed_ts IS NOT NULL AS ts_parsed,
      severity, message, file, line, context FROM parsed)
SELECT line_id, ts, ts_parsed, severity, message, file, line, context FROM recs
WHERE ts >= TIMESTAMP '2025-12-15 12:00:00'
