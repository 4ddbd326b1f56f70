WITH reach AS (
    SELECT
        target_role,
        count(DISTINCT candidate_id) FILTER (step = 'sourced') AS n_sourced,
        count(DISTINCT candidate_id) FILTER (step = 'contacted') AS n_contacted,
        count(DISTINCT candidate_id) FILTER (step = 'screen') AS n_screen,
        count(DISTINCT candidate_id) FILTER (step = 'interview') AS n_interview,
        count(DISTINCT candidate_id) FILTER (step = 'offer') AS n_offer,
        count(DISTINCT candidate_id) FILTER (step = 'hired') AS n_hired
    FROM include(timed_events)
    JOIN candidates USING (candidate_id)
    WHERE replace(target_role, ' ', '') <> ''
    GROUP BY target_role
)
SELECT
    target_role,
    n_sourced,
    n_contacted, rate(n_contacted, n_sourced) AS sourced_to_contacted,
    n_screen, rate(n_screen, n_contacted) AS contacted_to_screen,
    n_interview, rate(n_interview, n_screen) AS screen_to_interview,
    n_offer, rate(n_offer, n_interview) AS interview_to_offer,
    n_hired, rate(n_hired, n_offer) AS offer_to_hired
FROM reach
