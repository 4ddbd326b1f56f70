WITH RECURSIVE visits AS (
    SELECT candidate_id, step_no, entered
    FROM include(timed_events) JOIN include(funnel_steps) USING (step)
    WHERE entered IS NOT NULL
),
completed AS (
    SELECT candidate_id, step_no, min(entered) AS completed_at FROM visits WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT v.candidate_id, v.step_no, min(v.entered)
    FROM completed AS c
    JOIN visits AS v ON v.candidate_id = c.candidate_id AND v.step_no = c.step_no + 1 AND v.entered >= completed_at
    GROUP BY ALL
)
SELECT
    step_no,
    step,
    (SELECT count(DISTINCT candidate_id) FROM visits AS v WHERE v.step_no = s.step_no) AS n_reached,
    (SELECT count(*) FROM completed AS c WHERE c.step_no = s.step_no) AS n_in_order
FROM include(funnel_steps) AS s
