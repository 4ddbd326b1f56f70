SELECT 'candidates_duplicates_removed' AS metric, count(*) AS n
FROM candidates ANTI JOIN include(clean_candidates) USING (candidate_id)
UNION ALL
SELECT 'invalid_stage_events', count(*) FROM include(invalid_events)
