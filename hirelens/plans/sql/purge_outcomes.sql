WITH stays AS (
    SELECT
        candidate_id,
        count(*) AS n_events,
        bool_or(stage_name = 'Hired') AS hired,
        max(greatest(readable(entered_stage_at), readable(exited_stage_at))) AS last_stay
    FROM stage_events
    GROUP BY candidate_id
),
scores AS (
    SELECT candidate_id, count(*) AS n_scores, max(readable(submitted_at)) AS last_score
    FROM scorecards
    GROUP BY candidate_id
)
SELECT
    candidate_id,
    greatest(readable(applied_at), last_stay, last_score) AS last_activity_at,
    coalesce(last_activity_at < TIMESTAMP '2025-04-01', false) AND NOT coalesce(hired, false) AS purged,
    CASE WHEN purged THEN coalesce(n_events, 0) ELSE 0 END AS n_events_removed,
    CASE WHEN purged THEN coalesce(n_scores, 0) ELSE 0 END AS n_scorecards_removed,
    CASE WHEN purged THEN 0 ELSE 1 + coalesce(n_events, 0) + coalesce(n_scores, 0) END AS n_rows_left
FROM candidates
LEFT JOIN stays USING (candidate_id)
LEFT JOIN scores USING (candidate_id)
