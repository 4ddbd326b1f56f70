WITH results AS (
    SELECT
        source_channel,
        arg_max(stage_name, active_no) AS furthest_stage,
        CASE
            WHEN bool_or(step = 'hired') THEN 'hired'
            WHEN bool_or(step = 'withdrawn') THEN 'withdrawn'
            WHEN bool_or(step = 'rejected') THEN 'rejected'
        END AS result
    FROM include(normalized_candidates)
    LEFT JOIN include(timed_events) USING (candidate_id)
    GROUP BY candidate_id, source_channel
)
SELECT
    source_channel,
    furthest_stage,
    count(*) AS n_candidates,
    count(*) FILTER (result = 'hired') AS n_hired,
    count(*) FILTER (result = 'withdrawn') AS n_withdrawn,
    count(*) FILTER (result = 'rejected') AS n_rejected,
    count(*) FILTER (result IS NULL) AS n_undecided
FROM results
GROUP BY ALL
