-- Parsed error files whose code is not stored yet, one per code: the newest (then base name, path).
WITH files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS base, regexp_replace(regexp_extract(path, '[^/]*$'), '(?i)\.log$', '') AS code, mtime, length, content,
    coalesce(file_id, strftime(mtime, '%Y-%m-%d %H:%M:%S')) AS identity
  FROM raw_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '([0-9]+|error_[0-9].*|.*\.error|.*\.log)')),
recs AS (
  SELECT * FROM files
  WHERE mtime IS NOT NULL AND content IS NOT NULL AND octet_length(content) > 0 AND content <> '0'::BLOB
    AND code NOT IN (SELECT code FROM occurrences WHERE code IS NOT NULL))
SELECT path, code FROM (
  SELECT path, code, row_number() OVER (PARTITION BY code ORDER BY mtime DESC, base, path) AS k FROM recs)
WHERE k = 1
