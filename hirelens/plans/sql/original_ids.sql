SELECT candidate_id, min(candidate_id) OVER (PARTITION BY full_name, current_company, target_role) AS original_id
FROM include(normalized_candidates)
