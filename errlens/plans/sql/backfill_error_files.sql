-- Limited runs (1000 files) from an empty ledger until one imports nothing: outcome of one unlimited walk;
-- a file settles in run (winners before it) // 1000 + 1; null time or content settles in the last run.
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
  FROM files f LEFT JOIN (SELECT * FROM ledger WHERE false) l ON l.path = f.path),
walked AS (
  SELECT *, CASE WHEN NOT err THEN row_number() OVER (PARTITION BY err ORDER BY mtime DESC, base, path) END AS pos,
    NOT err AND NOT tracked AND NOT stored AND NOT empty AND NOT expired AS candidate
  FROM flags),
winners AS (
  SELECT code, min(pos) AS wpos FROM walked WHERE candidate GROUP BY code),
outcomes AS (
  SELECT w.path, w.code, w.pos, w.err,
    CASE WHEN w.err THEN 'error'
         WHEN w.stored OR (n.wpos IS NOT NULL AND n.wpos < w.pos) THEN 'known_code'
         WHEN w.empty THEN 'empty'
         WHEN w.expired THEN 'expired'
         ELSE 'imported' END AS outcome
  FROM walked w LEFT JOIN winners n ON n.code = w.code),
counted AS (
  SELECT *, coalesce(sum(CASE WHEN outcome = 'imported' THEN 1 ELSE 0 END)
    OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM outcomes WHERE NOT err)
SELECT path, code, outcome, (before // 1000 + 1)::INTEGER AS runs FROM counted
UNION ALL
SELECT path, code, outcome,
  ((SELECT count(*) FROM outcomes WHERE outcome = 'imported') + 999) // 1000 + 1 AS runs
FROM outcomes WHERE err
