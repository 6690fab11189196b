SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '(?i)\.log$', '') AS code, mtime, length, file_id FROM raw_files WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '([0-9]+|error_[0-9].*|.*\.error|.*\.log)')
