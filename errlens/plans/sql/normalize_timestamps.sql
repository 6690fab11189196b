-- Bracket text T of each line; the first readable format wins (year-less times take 2026, the year of as_of), else as_of with the flag false.
WITH l AS (
  SELECT DISTINCT line_id, regexp_extract(value, '^\[([^\]]*)\]', 1) AS t
  FROM log_lines WHERE regexp_matches(value, '^\[[^\]]*\]')),
p AS (
  SELECT line_id, t,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN [t[1:4], t[6:7], t[9:10], t[12:13], t[15:16], t[18:19]] END AS f1,
    CASE WHEN regexp_full_match(t, '\d{2}-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2} \S+')
         THEN [t[8:11], t[4:6], t[1:2], t[13:14], t[16:17], t[19:20]] END AS f2,
    CASE WHEN regexp_full_match(t, '\d-[A-Za-z]{3}-\d{4} \d{2}:\d{2}:\d{2} \S+')
         THEN [t[7:10], t[3:5], t[1:1], t[12:13], t[15:16], t[18:19]] END AS f3,
    CASE WHEN regexp_full_match(t, '[A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}')
         THEN ['2026', t[1:3], t[5:6], t[8:9], t[11:12], t[14:15]] END AS f4,
    CASE WHEN regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}')
         THEN [t[1:4], t[6:7], t[9:10], t[12:13], t[15:16], t[18:19]] END AS f5,
    CASE WHEN regexp_matches(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+')
         THEN [regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 3),
               regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 2),
               regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 1),
               regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 4),
               regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 5),
               regexp_extract(t, '(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+', 6)] END AS f6
  FROM l),
s AS (
  SELECT line_id, list_transform([f1, f2, f3, f4, f5, f6], lambda f:
    CASE WHEN f IS NULL THEN NULL ELSE
      try_strptime(f[1] || '-' || lpad(coalesce(try_cast(f[2] AS INTEGER),
                     list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(f[2])))::VARCHAR, 2, '0')
                   || '-' || lpad(f[3], 2, '0') || ' ' || f[4] || ':' || f[5] || ':' || f[6], '%Y-%m-%d %H:%M:%S')
    END) AS cands
  FROM p)
SELECT line_id, coalesce(list_filter(cands, lambda c: c IS NOT NULL)[1], TIMESTAMP '2026-01-14 12:00:00') AS ts,
       list_filter(cands, lambda c: c IS NOT NULL)[1] IS NOT NULL AS ts_parsed
FROM s
