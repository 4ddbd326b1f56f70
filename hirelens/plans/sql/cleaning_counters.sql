WITH records AS (
    SELECT
        table_name, malformed, field['full_name'] AS name, field['current_company'] AS company,
        field['target_role'] AS role, field['stage_name'] AS label
    FROM include(split_records)
    WHERE table_name IN ('candidates', 'stage_events')
),
people AS (
    SELECT count(*) AS n, count(DISTINCT (stripped(name), stripped(company), stripped(role))) AS n_clean
    FROM records WHERE table_name = 'candidates' AND NOT malformed
),
events AS (
    SELECT count(*) AS n, count(*) FILTER (stripped(label) IN include(valid_labels)) AS n_clean
    FROM records WHERE table_name = 'stage_events' AND NOT malformed
)
SELECT 'candidates_clean' AS metric, n_clean AS n FROM people
UNION ALL SELECT 'candidates_duplicates_removed', n - n_clean FROM people
UNION ALL SELECT 'events_clean', n_clean FROM events
UNION ALL SELECT 'invalid_stage_events', n - n_clean FROM events
UNION ALL SELECT 'malformed_records', count(*) FROM records WHERE malformed
