SELECT r.path, regexp_replace(regexp_extract(r.path, '[^/]*$'), '(?i)\.log$', '') AS code FROM raw_files r
WHERE regexp_full_match(regexp_extract(r.path, '[^/]*$'), '([0-9]+|error_[0-9].*|.*\.error|.*\.log)') AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.path = r.path
  AND l.file_id = coalesce(r.file_id, strftime(r.mtime, '%Y-%m-%d %H:%M:%S')) AND l.last_offset >= r.length)
