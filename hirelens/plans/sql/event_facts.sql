SELECT
    event_id, candidate_id, stage_name, e.owner, target_role, source_channel,
    entered AS entered_at,
    exited AS exited_at,
    entered::DATE AS entered_date,
    lpad(year(entered)::VARCHAR, 4, '0') || strftime(entered, '-%W') AS year_week,
    elapsed(entered, exited) / 86400 AS duration_days
FROM include(timed_events) AS e
JOIN candidates USING (candidate_id)
WHERE stage_name <> 'InvalidStage'
