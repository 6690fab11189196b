-- One import run: as_of 2026-01-14 12:00:00, retention 30 days, limit 1000, walk newest first.
WITH files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS base, regexp_replace(regexp_extract(path, '[^/]*$'), '(?i)\.log$', '') AS code, mtime, length, content,
    coalesce(file_id, strftime(mtime, '%Y-%m-%d %H:%M:%S')) AS identity
  FROM raw_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '([0-9]+|error_[0-9].*|.*\.error|.*\.log)')),
flags AS (
  SELECT f.*, (f.mtime IS NULL OR f.content IS NULL) AS err,
    coalesce(l.file_id = f.identity AND l.last_offset >= f.length, false) AS tracked,
    f.code IN (SELECT code FROM occurrences WHERE code IS NOT NULL) AS stored,
    coalesce(octet_length(f.content) = 0 OR f.content = '0'::BLOB, false) AS empty,
    coalesce(f.mtime < TIMESTAMP '2025-12-15 12:00:00', false) AS expired
  FROM files f LEFT JOIN ledger l ON l.path = f.path),
walked AS (
  SELECT *, CASE WHEN NOT err THEN row_number() OVER (PARTITION BY err ORDER BY mtime DESC, base, path) END AS pos,
    NOT err AND NOT tracked AND NOT stored AND NOT empty AND NOT expired AS candidate
  FROM flags),
winners AS (
  SELECT code, min(pos) AS wpos FROM walked WHERE candidate GROUP BY code),
ranked AS (
  SELECT wpos, row_number() OVER (ORDER BY wpos) AS wrank FROM winners),
cutoff AS (SELECT (SELECT wpos FROM ranked WHERE wrank = 1000) AS cpos),
outcomes AS (
  SELECT w.path, w.code, w.pos AS rank, w.identity, w.length,
    CASE WHEN w.err THEN 'error'
         WHEN (SELECT cpos FROM cutoff) IS NOT NULL AND w.pos > (SELECT cpos FROM cutoff) THEN 'deferred'
         WHEN w.tracked THEN 'tracked'
         WHEN w.stored OR (n.wpos IS NOT NULL AND n.wpos < w.pos) THEN 'known_code'
         WHEN w.empty THEN 'empty'
         WHEN w.expired THEN 'expired'
         ELSE 'imported' END AS outcome
  FROM walked w LEFT JOIN winners n ON n.code = w.code)
SELECT path, code, rank::BIGINT AS rank, outcome FROM outcomes
