SELECT
    target_role, source_channel, location,
    count(DISTINCT candidate_id) AS n_candidates,
    count(DISTINCT candidate_id) FILTER (step = 'sourced') AS n_sourced,
    count(DISTINCT candidate_id) FILTER (step = 'contacted') AS n_contacted,
    count(DISTINCT candidate_id) FILTER (step = 'screen') AS n_screen,
    count(DISTINCT candidate_id) FILTER (step = 'interview') AS n_interview,
    count(DISTINCT candidate_id) FILTER (step = 'offer') AS n_offer,
    count(DISTINCT candidate_id) FILTER (step = 'hired') AS n_hired,
    n_hired / n_candidates AS hire_rate
FROM include(normalized_candidates)
LEFT JOIN include(timed_events) USING (candidate_id)
GROUP BY CUBE (target_role, source_channel, location)
HAVING n_candidates > 0
