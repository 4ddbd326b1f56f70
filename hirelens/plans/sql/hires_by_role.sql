SELECT target_role, count(*) AS hired_count FROM include(event_facts) WHERE stage_name = 'Hired' GROUP BY ALL
