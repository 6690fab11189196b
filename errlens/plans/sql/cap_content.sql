SELECT path, CASE WHEN content IS NULL THEN NULL ELSE content[1:102400] END AS content,
  octet_length(content[1:102400])::BIGINT AS capped_length,
  CASE WHEN content IS NULL THEN NULL ELSE octet_length(content) > 102400 END AS was_capped FROM raw_files
