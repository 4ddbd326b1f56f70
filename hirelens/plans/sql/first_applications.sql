SELECT * FROM candidates
WHERE candidate_id IN (SELECT min(candidate_id) FROM candidates GROUP BY full_name, current_company, target_role)
