WITH compared AS (
    SELECT
        *,
        avg(score) OVER (
            PARTITION BY candidate_id, subject
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS peer_mean
    FROM include(final_scores)
)
SELECT
    interviewer AS interviewer_name,
    count(*) AS n_scores,
    count(peer_mean) AS n_compared,
    avg(score) FILTER (peer_mean IS NOT NULL) AS own_avg,
    avg(peer_mean) AS peer_avg,
    avg((abs(score - peer_mean) <= 1)::INT) AS agreement
FROM compared
GROUP BY ALL
