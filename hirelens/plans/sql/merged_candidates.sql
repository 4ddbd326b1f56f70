WITH held AS (
    SELECT
        *,
        (SELECT count(*) FROM stage_events AS e WHERE e.candidate_id = c.candidate_id) AS events,
        (SELECT count(*) FROM scorecards AS s WHERE s.candidate_id = c.candidate_id) AS cards
    FROM include(original_ids) AS c
)
SELECT
    original_id AS candidate_id,
    count(*) AS n_applications,
    sum(events)::BIGINT AS n_events,
    sum(cards)::BIGINT AS n_scorecards,
    sum(CASE WHEN held.candidate_id <> original_id THEN events + cards ELSE 0 END)::BIGINT AS n_moved
FROM held
GROUP BY original_id
