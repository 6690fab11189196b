SELECT fingerprint, occurrence_count, ignored FROM error_types
WHERE fingerprint IN (SELECT fingerprint FROM occurrences WHERE fingerprint IS NOT NULL)
