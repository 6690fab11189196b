SELECT code, min(fingerprint) AS fingerprint FROM occurrences WHERE code IS NOT NULL GROUP BY code
