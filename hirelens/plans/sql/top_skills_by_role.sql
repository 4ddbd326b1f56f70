SELECT
    target_role,
    (row_number() OVER (PARTITION BY target_role ORDER BY count(*) DESC, skill))::INT AS place,
    skill,
    count(*) AS n_candidates,
    count(*) FILTER ('Hired' IN labels) AS n_hired
FROM include(held_skills)
JOIN include(normalized_candidates) USING (candidate_id)
LEFT JOIN include(candidate_labels) USING (candidate_id)
WHERE target_role <> ''
GROUP BY target_role, skill
QUALIFY place <= 10
