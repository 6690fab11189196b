SELECT path, rnk::INT AS rank FROM (SELECT path, row_number() OVER (
    ORDER BY mtime DESC, regexp_extract(path, '[^/]*$'), path) AS rnk
  FROM raw_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '([0-9]+|error_[0-9].*|.*\.error|.*\.log)') AND mtime IS NOT NULL AND content IS NOT NULL) WHERE rnk <= 1000
