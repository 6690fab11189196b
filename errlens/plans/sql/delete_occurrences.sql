SELECT id, fingerprint FROM occurrences WHERE NOT analyzed
