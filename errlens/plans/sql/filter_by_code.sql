SELECT id FROM occurrences WHERE code ILIKE '%ka_1%'
