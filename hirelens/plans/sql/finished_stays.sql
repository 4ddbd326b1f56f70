SELECT *, elapsed(entered, exited) AS seconds
FROM include(timed_events)
WHERE entered_stage_at <> '' AND NOT is_open
    AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn', 'InvalidStage')
