SELECT id FROM occurrences WHERE message ILIKE '%sqlstate[42s02]%' OR file ILIKE '%sqlstate[42s02]%'
  OR code ILIKE '%sqlstate[42s02]%'
