-- IPv4 with four parts 0-255 (no leading zeros) keeps three parts; IPv6 of hexadecimal groups has '::'
-- expanded to zero groups and groups five to eight starred; anything else keeps a short prefix.
WITH r AS (SELECT DISTINCT id, ip_address AS ip FROM requests),
v AS (
  SELECT id, ip,
    regexp_full_match(coalesce(ip, ''),
      '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') AS v4,
    regexp_full_match(coalesce(ip, ''),
      '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}|([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){0,6})?::([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){0,6})?') AS v6shape,
    contains(coalesce(ip, ''), '::') AS gap
  FROM r),
g AS (
  SELECT *,
    CASE WHEN gap THEN string_split(ip, '::')[1] ELSE ip END AS lpart,
    CASE WHEN gap THEN string_split(ip, '::')[2] ELSE '' END AS rpart
  FROM v),
l AS (
  SELECT *,
    CASE WHEN lpart = '' THEN []::VARCHAR[] ELSE string_split(lpart, ':') END AS lg,
    CASE WHEN rpart = '' THEN []::VARCHAR[] ELSE string_split(rpart, ':') END AS rg
  FROM g)
SELECT id, CASE
  WHEN ip IS NULL THEN NULL
  WHEN v4 THEN regexp_replace(ip, '\.[0-9]+$', '.***')
  WHEN v6shape AND (NOT gap OR len(lg) + len(rg) <= 7) THEN
    array_to_string(list_slice(list_concat(lg, list_transform(range(8 - len(lg) - len(rg)), lambda x: '0'), rg), 1, 4), ':')
      || ':***:***:***:***'
  ELSE substring(ip, 1, CASE WHEN length(ip) <= 3 THEN 0 ELSE least(3, (3 * length(ip)) // 10) END)
       || repeat('*', length(ip) - CASE WHEN length(ip) <= 3 THEN 0 ELSE least(3, (3 * length(ip)) // 10) END)
  END AS ip_address
FROM l
