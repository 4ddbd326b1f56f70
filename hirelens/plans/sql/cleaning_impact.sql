WITH raw AS include(timed_events),
cleaned_events AS include(normalized_events),
cleaned AS (WITH stage_events AS (SELECT * FROM cleaned_events) SELECT * FROM include(timed_events)),
surviving AS (SELECT * FROM cleaned SEMI JOIN include(clean_candidates) USING (candidate_id)),
steps AS (SELECT step FROM include(funnel_steps) UNION ALL VALUES ('rejected'), ('withdrawn'))
SELECT
    step,
    (SELECT count(DISTINCT candidate_id) FROM raw WHERE raw.step = steps.step) AS n_raw,
    (SELECT count(DISTINCT candidate_id) FROM cleaned WHERE cleaned.step = steps.step) AS n_clean_labels,
    (SELECT count(DISTINCT candidate_id) FROM surviving WHERE surviving.step = steps.step) AS n_clean
FROM steps
