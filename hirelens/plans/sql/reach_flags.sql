SELECT
    candidate_id,
    (count(*) FILTER (step = 'sourced') > 0)::INT AS reached_sourced,
    (count(*) FILTER (step = 'contacted') > 0)::INT AS reached_contacted,
    (count(*) FILTER (step = 'screen') > 0)::INT AS reached_screen,
    (count(*) FILTER (step = 'interview') > 0)::INT AS reached_interview,
    (count(*) FILTER (step = 'offer') > 0)::INT AS reached_offer,
    (count(*) FILTER (step = 'hired') > 0)::INT AS reached_hired,
    (count(*) FILTER (step = 'rejected') > 0)::INT AS reached_rejected,
    (count(*) FILTER (step = 'withdrawn') > 0)::INT AS reached_withdrawn
FROM include(timed_events)
GROUP BY candidate_id
