SELECT
    target_role,
    source_channel,
    count(*) AS n_hired,
    avg(days) AS avg_days,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days
FROM (SELECT *, elapsed(applied, hired) / 86400 AS days FROM include(first_hires) WHERE hired IS NOT NULL)
GROUP BY ALL
