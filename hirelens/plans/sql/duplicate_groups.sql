SELECT DISTINCT
    full_name, current_company, target_role,
    count(*) OVER (PARTITION BY full_name, current_company, target_role) AS c
FROM candidates
QUALIFY c > 1
