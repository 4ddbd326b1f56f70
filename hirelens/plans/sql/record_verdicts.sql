WITH keyed AS (
    SELECT
        *,
        id[CASE table_name
            WHEN 'job_roles' THEN 'role_id'
            WHEN 'candidates' THEN 'candidate_id'
            WHEN 'stage_events' THEN 'event_id'
            WHEN 'scorecards' THEN 'scorecard_id'
        END] AS key,
        CASE
            WHEN table_name NOT IN ('job_roles', 'candidates', 'stage_events', 'scorecards', 'market_map')
                THEN 'unknown_table'
            WHEN malformed THEN 'malformed'
            WHEN table_name <> 'market_map' AND key IS NULL
                OR table_name = 'job_roles' AND field['role_name'] IS NULL
                OR table_name = 'candidates' AND field['full_name'] IS NULL
                OR table_name = 'stage_events' AND field['stage_name'] IS NULL
                OR table_name IN ('stage_events', 'scorecards') AND id['candidate_id'] IS NULL
                THEN 'missing_required'
        END AS fault
    FROM include(split_records)
)
SELECT
    record_id,
    table_name,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN key IS NOT NULL AND row_number() OVER (PARTITION BY table_name, key, fault ORDER BY record_id) > 1
            THEN 'duplicate_key'
        WHEN table_name IN ('stage_events', 'scorecards')
            AND id['candidate_id'] NOT IN (SELECT key FROM keyed WHERE table_name = 'candidates' AND fault IS NULL)
            THEN 'orphan'
        ELSE 'loaded'
    END AS verdict
FROM keyed
