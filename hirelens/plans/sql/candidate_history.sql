WITH states AS (
    SELECT candidate_id, NULL::TIMESTAMPTZ AS valid_from, false AS is_deleted, target_role, current_stage, owner
    FROM candidates
    UNION ALL
    SELECT candidate_id, changed_at, is_deleted, target_role, current_stage, owner
    FROM candidate_feed
    WHERE candidate_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id, changed_at ORDER BY message_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY candidate_id ORDER BY valid_from NULLS FIRST)
    QUALIFY is_deleted
        OR lag(is_deleted, 1, true) OVER history
        OR target_role IS DISTINCT FROM lag(target_role) OVER history
        OR current_stage IS DISTINCT FROM lag(current_stage) OVER history
        OR owner IS DISTINCT FROM lag(owner) OVER history
)
SELECT
    candidate_id,
    (count(*) FILTER (NOT is_deleted) OVER history)::INT AS version_no,
    target_role, current_stage, owner, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY candidate_id ORDER BY valid_from NULLS FIRST)
QUALIFY NOT is_deleted
