WITH first_visits AS (
    SELECT * FROM include(timed_events)
    WHERE entered IS NOT NULL AND step IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id, stage_name ORDER BY entered, event_id) = 1
),
routes AS (
    SELECT string_agg(stage_name, ' > ' ORDER BY entered, event_id) AS route, min(entered) AS began, max(entered) AS ended
    FROM first_visits
    GROUP BY candidate_id
)
SELECT route, count(*) AS n_candidates, avg(elapsed(began, ended)) / 86400 AS avg_days FROM routes GROUP BY ALL
