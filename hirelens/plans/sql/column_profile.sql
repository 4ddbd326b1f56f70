WITH cells AS (
    SELECT 'job_roles' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM job_roles) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'candidates' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM candidates) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stage_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stage_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'scorecards' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM scorecards) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'market_map' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM market_map) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name, cell, n, CASE WHEN data_type = 'BIGINT' THEN cell::BIGINT END AS number
    FROM information_schema.columns
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
    WHERE table_name IN ('job_roles', 'candidates', 'stage_events', 'scorecards', 'market_map')
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (cell IS NOT NULL AND stripped(cell) = ''), 0)::BIGINT AS n_blank,
    coalesce(sum(n) FILTER (stripped(cell) NOT IN ('', cell)), 0)::BIGINT AS n_padded,
    count(cell) AS n_distinct,
    first(cell ORDER BY n DESC, number, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    min(number) AS min_number,
    max(number) AS max_number
FROM counted
GROUP BY table_name, column_name
