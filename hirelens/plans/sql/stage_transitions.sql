WITH moves AS (
    SELECT lag(stage_name) OVER history AS from_stage, stage_name AS to_stage, lag(entered) OVER history AS began, entered
    FROM include(timed_events)
    WHERE entered IS NOT NULL AND step IS NOT NULL
    WINDOW history AS (PARTITION BY candidate_id ORDER BY entered, event_id)
)
SELECT
    from_stage,
    to_stage,
    count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage) AS share,
    avg(elapsed(began, entered)) / 86400 AS avg_days
FROM moves
WHERE from_stage IS NOT NULL
GROUP BY from_stage, to_stage
