SELECT
    candidate_id,
    (SELECT owner FROM candidates AS c WHERE c.candidate_id = e.candidate_id) AS owner,
    count(*) AS n_panel_events,
    (SELECT count(*) FROM scorecards AS s WHERE s.candidate_id = e.candidate_id) AS n_scorecards,
    candidate_id IN (SELECT candidate_id FROM scorecards) AS scored
FROM stage_events AS e
WHERE stage_name = 'Panel'
GROUP BY candidate_id
