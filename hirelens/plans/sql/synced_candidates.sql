SELECT c.* REPLACE (coalesce(latest.current_stage, c.current_stage) AS current_stage)
FROM candidates AS c
LEFT JOIN include(latest_stage) AS latest USING (candidate_id)
