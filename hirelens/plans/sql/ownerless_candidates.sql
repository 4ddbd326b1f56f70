SELECT * FROM candidates WHERE regexp_full_match(coalesce(owner, ''), ' *')
