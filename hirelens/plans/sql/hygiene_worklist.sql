SELECT 'missing_owner' AS check_name, candidate_id AS row_id, candidate_id, owner
FROM candidates WHERE regexp_full_match(coalesce(owner, ''), ' *')
UNION ALL
SELECT 'missing_target_role', candidate_id, candidate_id, owner
FROM candidates WHERE regexp_full_match(coalesce(target_role, ''), ' *')
UNION ALL
SELECT 'missing_current_stage', candidate_id, candidate_id, owner
FROM candidates WHERE regexp_full_match(coalesce(current_stage, ''), ' *')
UNION ALL
SELECT 'invalid_stage_labels', event_id, candidate_id, owner
FROM include(timed_events) WHERE step IS NULL
UNION ALL
SELECT 'stage_date_issues_exited_le_entered', event_id, candidate_id, owner
FROM include(timed_events) WHERE exited <= entered AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn')
