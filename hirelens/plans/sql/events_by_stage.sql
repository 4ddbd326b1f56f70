SELECT stage_name, count(*) AS n_events FROM stage_events GROUP BY ALL
