SELECT
    'job_roles' AS table_name, 'role_id' AS column_name, 'primary_key' AS constraint_name,
    count(*) - count(DISTINCT role_id) AS n
FROM job_roles
UNION ALL
SELECT 'candidates', 'candidate_id', 'primary_key', count(*) - count(DISTINCT candidate_id) FROM candidates
UNION ALL
SELECT 'stage_events', 'event_id', 'primary_key', count(*) - count(DISTINCT event_id) FROM stage_events
UNION ALL
SELECT 'scorecards', 'scorecard_id', 'primary_key', count(*) - count(DISTINCT scorecard_id) FROM scorecards
UNION ALL
SELECT 'job_roles', 'role_name', 'not_null', count(*) - count(role_name) FROM job_roles
UNION ALL
SELECT 'candidates', 'full_name', 'not_null', count(*) - count(full_name) FROM candidates
UNION ALL
SELECT 'stage_events', 'candidate_id', 'not_null', count(*) - count(candidate_id) FROM stage_events
UNION ALL
SELECT 'stage_events', 'stage_name', 'not_null', count(*) - count(stage_name) FROM stage_events
UNION ALL
SELECT 'scorecards', 'candidate_id', 'not_null', count(*) - count(candidate_id) FROM scorecards
UNION ALL
SELECT 'stage_events', 'candidate_id', 'foreign_key', count(candidate_id)
FROM stage_events ANTI JOIN candidates USING (candidate_id)
UNION ALL
SELECT 'scorecards', 'candidate_id', 'foreign_key', count(candidate_id)
FROM scorecards ANTI JOIN candidates USING (candidate_id)
