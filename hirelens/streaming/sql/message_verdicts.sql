SELECT DISTINCT
    message_id,
    event_id,
    candidate_id,
    stripped(stage_name) AS stage_name,
    CASE
        WHEN event_id IS NULL OR candidate_id IS NULL THEN 'missing_id'
        WHEN stripped(stage_name) NOT IN include(valid_labels) THEN 'invalid_stage'
        ELSE 'accepted'
    END AS verdict,
    epoch_us(received_at) - epoch_us(changed_at) > 3600e6 AS is_late
FROM event_feed
