WITH windows AS (
    SELECT candidate_id, readable(applied_at) AS applied, unnest([14, 30, 60, 90]) AS horizon_days
    FROM candidates
    WHERE applied IS NOT NULL
),
seen AS (
    SELECT w.*, e.step
    FROM windows AS w
    LEFT JOIN include(timed_events) AS e
        ON e.candidate_id = w.candidate_id AND entered BETWEEN applied AND applied + to_days(horizon_days)
)
SELECT
    date_trunc('month', applied)::DATE AS cohort_month,
    horizon_days,
    count(DISTINCT candidate_id) AS n_candidates,
    count(DISTINCT candidate_id) FILTER (step = 'screen') AS n_screen,
    count(DISTINCT candidate_id) FILTER (step = 'interview') AS n_interview,
    count(DISTINCT candidate_id) FILTER (step = 'offer') AS n_offer,
    count(DISTINCT candidate_id) FILTER (step = 'hired') AS n_hired
FROM seen
GROUP BY ALL
