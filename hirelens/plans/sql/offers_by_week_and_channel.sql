SELECT
    year_week,
    source_channel,
    count(*) AS n_offers,
    count(DISTINCT candidate_id) AS n_candidates,
    max(duration_days) AS max_days
FROM include(event_facts)
WHERE stage_name = 'Offer' AND entered_at IS NOT NULL
GROUP BY ALL
