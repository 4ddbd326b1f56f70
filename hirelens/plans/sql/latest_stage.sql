SELECT
    candidate_id, event_id, stage_name AS current_stage, entered_stage_at,
    count(*) OVER (PARTITION BY candidate_id) AS n_events
FROM include(timed_events)
QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY entered DESC NULLS FIRST, event_id DESC) = 1
