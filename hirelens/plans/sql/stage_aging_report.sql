SELECT candidate_id, stage_name, rounded_days(seconds, 1) AS duration_days, entered_stage_at, exited_stage_at
FROM include(finished_stays)
WHERE seconds > 7 * 86400
