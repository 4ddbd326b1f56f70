SELECT 'job_roles' AS table_name, count(*) AS n FROM job_roles
UNION ALL SELECT 'candidates', count(*) FROM candidates
UNION ALL SELECT 'stage_events', count(*) FROM stage_events
UNION ALL SELECT 'scorecards', count(*) FROM scorecards
UNION ALL SELECT 'market_map', count(*) FROM market_map
