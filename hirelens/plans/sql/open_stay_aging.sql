WITH latest AS (
    SELECT *, TIMESTAMP '2026-04-01' AS as_of FROM include(timed_events)
    WHERE entered <= as_of
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY entered DESC, event_id DESC) = 1
)
SELECT candidate_id, event_id, stage_name, owner, elapsed(entered, as_of) / 86400 AS days_waiting
FROM latest
WHERE active_no IS NOT NULL AND days_waiting > 7 AND (is_open OR exited > as_of)
