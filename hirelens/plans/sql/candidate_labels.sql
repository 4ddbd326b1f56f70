-- Each candidate's set of labels, and whether they have any scorecard.
SELECT
    candidate_id,
    list(DISTINCT stage_name) AS labels,
    candidate_id IN (SELECT candidate_id FROM scorecards) AS scored
FROM stage_events
GROUP BY candidate_id
