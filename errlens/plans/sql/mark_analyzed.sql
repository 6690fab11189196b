SELECT id, analyzed OR id IN (SELECT id FROM requests) AS analyzed FROM occurrences
