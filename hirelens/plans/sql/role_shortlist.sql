SELECT
    target_role,
    (row_number() OVER (PARTITION BY target_role ORDER BY avg(score) DESC, count(*) DESC, candidate_id))::INT AS place,
    candidate_id,
    count(*) AS n_scores,
    avg(score) AS avg_score
FROM include(normalized_candidates)
JOIN scorecards USING (candidate_id)
WHERE target_role <> '' AND score BETWEEN 1 AND 5
    AND candidate_id NOT IN (SELECT candidate_id FROM stage_events WHERE stage_name IN ('Hired', 'Withdrawn'))
GROUP BY target_role, candidate_id
HAVING count(*) >= 5
QUALIFY place <= 10
