SELECT 'STAGE_AVG' AS section, stage_name, n_events, avg_days_in_stage, min_days, max_days
FROM include(stage_metrics)
UNION ALL
SELECT 'STALE', stage_name, candidate_id, duration_days, NULL, NULL
FROM include(stage_aging_report)
