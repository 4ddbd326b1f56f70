WITH stays AS (
    SELECT *, CASE WHEN is_open THEN TIMESTAMP 'infinity' ELSE exited END AS until
    FROM include(timed_events)
    WHERE active_no IS NOT NULL AND entered IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(entered)::DATE, TIMESTAMP '2026-04-01', INTERVAL 1 DAY)) AS midnight FROM stays
),
cells AS (
    SELECT midnight, unnest(['Sourced', 'Contacted', 'Recruiter Screen', 'Hiring Manager', 'Panel', 'Offer']) AS stage
    FROM days
)
SELECT
    midnight::DATE AS snapshot_date,
    stage AS stage_name,
    count(DISTINCT candidate_id) AS n_candidates,
    count(DISTINCT candidate_id) FILTER (elapsed(entered, midnight) > 7 * 86400) AS n_stale
FROM cells
LEFT JOIN stays ON stays.stage_name = stage AND entered <= midnight AND until > midnight
GROUP BY midnight, stage
