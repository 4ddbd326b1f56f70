WITH stays AS (
    SELECT stage_name, stripped(owner) AS owner, seconds, avg(seconds) OVER (PARTITION BY stage_name) AS usual
    FROM include(sound_stays)
)
SELECT
    stage_name,
    owner,
    count(*) AS n_stays,
    count(*) FILTER (seconds > 7 * 86400) AS n_stale,
    avg(seconds) / 86400 AS avg_days,
    avg(seconds) / nullif(min(usual), 0) AS pace,
    (rank() OVER (PARTITION BY stage_name ORDER BY n_stale DESC))::INT AS stale_rank
FROM stays
GROUP BY stage_name, owner
