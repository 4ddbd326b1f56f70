WITH demand AS (
    SELECT
        stripped(role_name) AS name,
        count(*) AS n_openings,
        sum(headcount) FILTER (headcount > 0) AS wanted,
        count(*) FILTER (status = 'Open') AS n_open,
        count(*) FILTER (status = 'Open' AND readable(target_close_date) < TIMESTAMP '2026-04-01') AS n_overdue
    FROM job_roles
    GROUP BY ALL
),
supply AS (
    SELECT target_role AS name, count(*) AS n_candidates, count(*) FILTER ('Hired' IN labels) AS n_hired
    FROM include(normalized_candidates) LEFT JOIN include(candidate_labels) USING (candidate_id)
    GROUP BY ALL
)
SELECT
    name AS role_name,
    coalesce(n_openings, 0) AS n_openings,
    coalesce(wanted, 0)::BIGINT AS headcount,
    coalesce(n_open, 0) AS n_open,
    coalesce(n_overdue, 0) AS n_overdue,
    coalesce(n_candidates, 0) AS n_candidates,
    coalesce(n_hired, 0) AS n_hired,
    coalesce(n_hired, 0) / wanted AS fill_rate
FROM demand FULL JOIN supply USING (name)
WHERE name <> ''
