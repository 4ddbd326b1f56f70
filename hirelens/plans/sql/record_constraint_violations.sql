WITH records AS (SELECT * FROM include(split_records) WHERE NOT malformed),
job_roles AS (
    SELECT id['role_id'] AS role_id, field['role_name'] AS role_name FROM records WHERE table_name = 'job_roles'
),
candidates AS (
    SELECT id['candidate_id'] AS candidate_id, field['full_name'] AS full_name
    FROM records WHERE table_name = 'candidates'
),
stage_events AS (
    SELECT id['event_id'] AS event_id, id['candidate_id'] AS candidate_id, field['stage_name'] AS stage_name
    FROM records WHERE table_name = 'stage_events'
),
scorecards AS (
    SELECT id['scorecard_id'] AS scorecard_id, id['candidate_id'] AS candidate_id
    FROM records WHERE table_name = 'scorecards'
)
SELECT * FROM include(store_integrity)
