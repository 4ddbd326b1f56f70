WITH totals AS (
    SELECT
        stage_name, count(*) AS n_events, count(seconds) AS n_stays,
        sum(seconds) AS total, min(seconds) AS shortest, max(seconds) AS longest
    FROM include(finished_stays)
    GROUP BY stage_name
)
SELECT
    stage_name,
    n_events,
    rounded_days(total, n_stays) AS avg_days_in_stage,
    rounded_days(shortest, 1) AS min_days,
    rounded_days(longest, 1) AS max_days
FROM totals
