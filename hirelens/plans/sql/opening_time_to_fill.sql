WITH openings AS (SELECT role_id, stripped(role_name) AS name, readable(open_date) AS opened FROM job_roles),
placed AS (
    SELECT role_id, candidate_id, elapsed(opened, hired) AS seconds
    FROM include(first_hires)
    JOIN openings ON name = target_role AND name <> '' AND opened <= applied
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY opened DESC, role_id DESC) = 1
)
SELECT
    role_id, count(candidate_id) AS n_candidates, count(seconds) AS n_hired, min(seconds) / 86400 AS days_to_first_hire
FROM openings LEFT JOIN placed USING (role_id)
GROUP BY ALL
