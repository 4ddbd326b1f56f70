-- Offers by week of entry and sourcing channel, with the longest wait for an answer.
WITH offers AS (
    SELECT
        year_week(entered_stage_at) AS year_week,
        candidate_id,
        days_between(entered_stage_at, exited_stage_at) AS days
    FROM stage_events
    WHERE stage_name = 'Offer'
),

-- One row per candidate and week before the join, so that no candidate's history can overload it.
per_candidate AS (
    SELECT year_week, candidate_id, count(*) AS n_offers, max(days) AS max_days
    FROM offers
    WHERE year_week IS NOT NULL
    GROUP BY year_week, candidate_id
)

SELECT
    year_week,
    source_channel,
    sum(n_offers) AS n_offers,
    count(*) AS n_candidates,
    max(max_days) AS max_days
FROM per_candidate
JOIN candidates USING (candidate_id)
GROUP BY year_week, source_channel;
