SELECT l.path, l.file_id, r.identity AS current_id, l.last_offset, r.length AS current_length,
  CASE WHEN r.path IS NULL THEN 'vanished'
       WHEN r.identity <> l.file_id THEN 'rotated'
       WHEN r.length > l.last_offset THEN 'grown'
       WHEN r.length < l.last_offset THEN 'shrunk'
       ELSE 'unchanged' END AS state
FROM ledger l LEFT JOIN (
  SELECT path, coalesce(file_id, strftime(mtime, '%Y-%m-%d %H:%M:%S')) AS identity, length FROM raw_files) r
  ON r.path = l.path
