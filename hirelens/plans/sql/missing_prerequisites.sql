WITH reached AS (
    SELECT DISTINCT candidate_id, step, step_no
    FROM include(timed_events) JOIN include(funnel_steps) USING (step)
)
SELECT reached.candidate_id, reached.step, earlier.step AS missing_step
FROM reached
JOIN include(funnel_steps) AS earlier ON earlier.step_no = reached.step_no - 1
ANTI JOIN reached AS met ON met.candidate_id = reached.candidate_id AND met.step = earlier.step
