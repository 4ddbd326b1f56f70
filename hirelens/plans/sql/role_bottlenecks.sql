SELECT
    target_role,
    stage_name,
    count(*) AS n_stays,
    avg(seconds) / 86400 AS avg_days,
    sum(seconds) / nullif(sum(sum(seconds)) OVER (PARTITION BY target_role), 0) AS time_share
FROM include(sound_stays)
JOIN include(normalized_candidates) USING (candidate_id)
WHERE target_role <> ''
GROUP BY target_role, stage_name, active_no
QUALIFY row_number() OVER (PARTITION BY target_role ORDER BY avg(seconds) DESC, active_no) = 1
