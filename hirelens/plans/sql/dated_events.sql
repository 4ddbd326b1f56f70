SELECT
    candidate_id,
    stage_name,
    entered::DATE AS entered_date,
    lpad(year(entered)::VARCHAR, 4, '0') || strftime(entered, '-%W') AS year_week
FROM include(timed_events)
WHERE entered_stage_at <> '' AND stage_name <> 'InvalidStage'
