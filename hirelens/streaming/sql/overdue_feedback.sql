SELECT event_id, candidate_id, owner, entered + INTERVAL 7 DAY AS due_at
FROM include(timed_events) AS e
WHERE stage_name = 'Panel' AND due_at <= TIMESTAMP '2026-04-01'
    AND NOT EXISTS (
        SELECT 1 FROM scorecards AS s
        WHERE s.candidate_id = e.candidate_id
            AND readable(submitted_at) BETWEEN entered AND entered + INTERVAL 7 DAY
    )
