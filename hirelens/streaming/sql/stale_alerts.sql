WITH stage_events AS (
    SELECT * FROM event_feed
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, message_id DESC) = 1
),
stays AS (
    SELECT *, CASE WHEN is_open THEN (SELECT epoch_us(max(changed_at)) FROM event_feed) ELSE epoch_us(exited) END AS until
    FROM include(timed_events)
)
SELECT event_id, candidate_id, stage_name, is_open, (until - epoch_us(entered)) / 86400e6 AS days_in_stage
FROM stays
WHERE NOT is_deleted AND active_no IS NOT NULL AND days_in_stage > 7
