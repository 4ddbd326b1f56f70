WITH applications AS (
    SELECT target_role, date_trunc('week', readable(applied_at)) AS monday, candidate_id
    FROM include(normalized_candidates)
    WHERE target_role <> '' AND monday IS NOT NULL
),
calendar AS (
    SELECT target_role, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM applications
    GROUP BY target_role
),
weeks AS (
    SELECT target_role, monday::DATE AS week_start, count(candidate_id) AS n_applications
    FROM calendar LEFT JOIN applications USING (target_role, monday)
    GROUP BY ALL
)
SELECT
    *,
    n_applications - lag(n_applications) OVER series AS weekly_change,
    avg(n_applications) OVER (series ROWS 3 PRECEDING) AS avg_4_weeks,
    (sum(n_applications) OVER series)::BIGINT AS running_total
FROM weeks
WINDOW series AS (PARTITION BY target_role ORDER BY week_start)
