SELECT
    stage_name,
    count(*) AS n_stays,
    quantile_cont(seconds / 86400, 0.25) AS p25_days,
    quantile_cont(seconds / 86400, 0.5) AS median_days,
    quantile_cont(seconds / 86400, 0.75) AS p75_days,
    quantile_cont(seconds / 86400, 0.9) AS p90_days,
    quantile_cont(seconds / 86400, 0.99) AS p99_days
FROM include(finished_stays)
WHERE seconds IS NOT NULL
GROUP BY ALL
