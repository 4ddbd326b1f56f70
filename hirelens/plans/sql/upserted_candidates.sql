WITH deciding AS (
    SELECT * FROM candidate_feed
    WHERE candidate_id IS NOT NULL AND full_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY changed_at DESC, message_id DESC) = 1
)
SELECT * FROM candidates ANTI JOIN deciding USING (candidate_id)
UNION ALL
SELECT * EXCLUDE (message_id, changed_at, received_at, is_deleted) FROM deciding WHERE NOT is_deleted
