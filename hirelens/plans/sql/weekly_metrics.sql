SELECT
    lpad(year(entered)::VARCHAR, 4, '0') || strftime(entered, '-%W') AS year_week,
    count(DISTINCT candidate_id) FILTER (step = 'sourced') AS sourced,
    count(DISTINCT candidate_id) FILTER (step = 'contacted') AS contacted,
    count(DISTINCT candidate_id) FILTER (step = 'screen') AS screen,
    count(DISTINCT candidate_id) FILTER (step = 'interview') AS interview,
    count(DISTINCT candidate_id) FILTER (step = 'offer') AS offer,
    count(DISTINCT candidate_id) FILTER (step = 'hired') AS hired,
    count(DISTINCT candidate_id) FILTER (step = 'rejected') AS rejected,
    count(DISTINCT candidate_id) FILTER (step = 'withdrawn') AS withdrawn
FROM include(timed_events)
WHERE entered_stage_at <> '' AND stage_name <> 'InvalidStage'
GROUP BY ALL
