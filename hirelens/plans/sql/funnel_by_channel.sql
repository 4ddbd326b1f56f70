WITH by_channel AS (SELECT candidate_id, source_channel AS target_role FROM candidates)
SELECT * RENAME (target_role AS source_channel)
FROM (WITH candidates AS (SELECT * FROM by_channel) SELECT * FROM include(role_funnel_metrics))
