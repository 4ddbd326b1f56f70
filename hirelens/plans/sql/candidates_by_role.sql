SELECT target_role, count(*) AS n_candidates FROM candidates GROUP BY ALL
