WITH deciding AS (
    SELECT * FROM event_feed
    WHERE event_id IS NOT NULL AND candidate_id IS NOT NULL AND stage_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, message_id DESC) = 1
),
changed_events AS (
    SELECT * FROM stage_events ANTI JOIN deciding USING (event_id)
    UNION ALL
    SELECT * EXCLUDE (message_id, changed_at, received_at, is_deleted) FROM deciding WHERE NOT is_deleted
)
SELECT * FROM (WITH stage_events AS (SELECT * FROM changed_events) SELECT * FROM include(weekly_metrics))
