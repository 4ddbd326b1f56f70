SELECT
    'stage_metrics' AS report, 1 AS report_no, count(*) AS n_rows, coalesce(sum(n_events), 0)::DOUBLE AS control_total
FROM include(stage_metrics)
UNION ALL
SELECT 'stage_aging_report', 2, count(*), coalesce(sum(duration_days), 0) FROM include(stage_aging_report)
UNION ALL
SELECT 'data_hygiene_report', 3, count(*), coalesce(sum(n), 0) FROM include(data_hygiene_report)
UNION ALL
SELECT 'kpi_summary', 4, count(*), coalesce(sum(value), 0) FROM include(kpi_summary)
UNION ALL
SELECT 'role_funnel_metrics', 5, count(*), coalesce(sum(n_sourced), 0) FROM include(role_funnel_metrics)
UNION ALL
SELECT 'weekly_metrics', 6, count(*), coalesce(sum(sourced), 0) FROM include(weekly_metrics)
