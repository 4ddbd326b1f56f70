WITH stage_events AS (SELECT DISTINCT * FROM event_feed),
windowed AS (
    SELECT *, to_timestamp((floor(epoch(changed_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM include(timed_events)
)
SELECT
    window_start,
    count(*) AS n_messages,
    count(*) FILTER (regexp_full_match(coalesce(owner, ''), ' *')) AS n_missing_owner,
    count(*) FILTER (step IS NULL) AS n_invalid_labels,
    count(*) FILTER (exited <= entered AND coalesce(stage_name, '') NOT IN ('Hired', 'Rejected', 'Withdrawn'))
        AS n_date_issues
FROM windowed
GROUP BY ALL
