WITH bands AS (
    SELECT DISTINCT lower(stripped(location)) AS place, est_comp_low, est_comp_high
    FROM market_map
    WHERE place <> '' AND est_comp_low BETWEEN 1 AND est_comp_high
),
asking AS (
    SELECT lower(stripped(location)) AS place, compensation_expectation AS pay FROM candidates WHERE pay > 0
)
SELECT
    place AS location,
    est_comp_low,
    est_comp_high,
    count(*) FILTER (pay < est_comp_low) AS n_below,
    count(*) FILTER (pay BETWEEN est_comp_low AND est_comp_high) AS n_within,
    count(*) FILTER (pay > est_comp_high) AS n_above
FROM bands LEFT JOIN asking USING (place)
GROUP BY ALL
