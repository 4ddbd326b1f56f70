WITH months AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS moment
),
first_cards AS (SELECT candidate_id, min(readable(submitted_at)) AS submitted FROM scorecards GROUP BY ALL),
applications AS (SELECT readable(applied_at) AS applied FROM candidates),
counts AS (
    SELECT
        moment::DATE AS as_of,
        (SELECT count(*) FROM applications WHERE applied < moment) AS total_candidates,
        count(DISTINCT candidate_id) FILTER (step = 'offer') AS offers,
        count(DISTINCT candidate_id) FILTER (step = 'hired') AS hired,
        count(DISTINCT candidate_id) FILTER (step = 'rejected') AS rejected,
        count(DISTINCT candidate_id) FILTER (step = 'withdrawn') AS withdrawn,
        count(DISTINCT candidate_id) FILTER (stage_name = 'Panel') AS panel_candidates,
        count(DISTINCT candidate_id) FILTER (stage_name = 'Panel' AND submitted < moment) AS scored
    FROM months
    LEFT JOIN include(timed_events) ON entered < moment
    LEFT JOIN first_cards USING (candidate_id)
    GROUP BY moment
)
SELECT
    * EXCLUDE (scored),
    rate(hired, offers) AS offer_acceptance_rate,
    rate(scored, panel_candidates) AS scorecard_completion_rate
FROM counts
