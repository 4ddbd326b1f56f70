SELECT candidate_id, stage_name, entered_stage_at, exited_stage_at, seconds / 86400 AS duration_days
FROM include(finished_stays)
