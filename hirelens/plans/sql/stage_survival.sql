WITH stays AS (
    SELECT
        stage_name,
        coalesce(exited <= TIMESTAMP '2026-04-01', false) AS ended,
        CASE WHEN ended THEN exited ELSE TIMESTAMP '2026-04-01' END AS until,
        (elapsed(entered, until) // 86400)::INT AS stay_days
    FROM include(timed_events)
    WHERE active_no IS NOT NULL AND entered < TIMESTAMP '2026-04-01' AND (is_open OR exited >= entered)
),
lengths AS (
    SELECT
        stage_name,
        stay_days,
        (SELECT count(*) FROM stays WHERE stage_name = s.stage_name AND stay_days >= s.stay_days) AS n_at_risk,
        count(*) AS n_ended
    FROM stays AS s
    WHERE ended
    GROUP BY stage_name, stay_days
)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY stage_name ORDER BY stay_days) AS survival FROM lengths
