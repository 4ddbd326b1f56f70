WITH schemas AS (
    SELECT 'job_roles' AS table_name, list(column_name) AS expected FROM (DESCRIBE job_roles)
    UNION ALL SELECT 'candidates', list(column_name) FROM (DESCRIBE candidates)
    UNION ALL SELECT 'stage_events', list(column_name) FROM (DESCRIBE stage_events)
    UNION ALL SELECT 'scorecards', list(column_name) FROM (DESCRIBE scorecards)
    UNION ALL SELECT 'market_map', list(column_name) FROM (DESCRIBE market_map)
),
records AS (
    SELECT * REPLACE (coalesce(expected, []) AS expected)
    FROM include(split_records) LEFT JOIN schemas USING (table_name)
)
SELECT
    table_name,
    file_name,
    header_line,
    count(*) AS n_records,
    count(*) FILTER (malformed) AS n_malformed,
    count(*) FILTER (NOT malformed AND len(fields) < len(names)) AS n_short,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([n FOR n IN list_distinct(names) IF n NOT IN expected]), ','), '')
        AS extra_columns
FROM records
GROUP BY ALL
