SELECT 'occurrences' AS table_name, (SELECT count(*) FROM occurrences)::BIGINT AS rows_before, 0::BIGINT AS rows_after
UNION ALL SELECT 'error_types', (SELECT count(*) FROM error_types)::BIGINT, 0::BIGINT
UNION ALL SELECT 'ledger', (SELECT count(*) FROM ledger)::BIGINT, 0::BIGINT
