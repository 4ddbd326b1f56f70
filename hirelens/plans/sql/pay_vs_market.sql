SELECT
    candidate_id,
    compensation_expectation,
    min(est_comp_low) AS band_low,
    max(est_comp_high) AS band_high,
    CASE
        WHEN compensation_expectation < band_low THEN 'below'
        WHEN compensation_expectation > band_high THEN 'above'
        ELSE 'within'
    END AS standing,
    compensation_expectation / ((band_low::DOUBLE + band_high) / 2) AS midpoint_ratio
FROM include(normalized_candidates) AS c
JOIN market_map AS m
    ON lower(stripped(m.company)) = lower(c.current_company) AND lower(stripped(m.location)) = lower(c.location)
WHERE compensation_expectation > 0 AND est_comp_low BETWEEN 1 AND est_comp_high
    AND '' NOT IN (c.current_company, c.location)
GROUP BY candidate_id, compensation_expectation
