WITH reach AS (
    SELECT
        sum(reached_sourced)::BIGINT AS n_sourced,
        sum(reached_contacted)::BIGINT AS n_contacted,
        sum(reached_screen)::BIGINT AS n_screen,
        sum(reached_interview)::BIGINT AS n_interview,
        sum(reached_offer)::BIGINT AS n_offer,
        sum(reached_hired)::BIGINT AS n_hired,
        sum(reached_rejected)::BIGINT AS n_rejected,
        sum(reached_withdrawn)::BIGINT AS n_withdrawn
    FROM include(reach_flags)
)
SELECT
    n_sourced,
    n_contacted, rate(n_contacted, n_sourced) AS sourced_to_contacted,
    n_screen, rate(n_screen, n_contacted) AS contacted_to_screen,
    n_interview, rate(n_interview, n_screen) AS screen_to_interview,
    n_offer, rate(n_offer, n_interview) AS interview_to_offer,
    n_hired, rate(n_hired, n_offer) AS offer_to_hired,
    n_rejected,
    n_withdrawn
FROM reach
