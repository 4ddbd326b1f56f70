-- Each application with a readable time, and its earliest hire at or after that time.
SELECT c.candidate_id, target_role, source_channel, applied, min(entered) AS hired
FROM (SELECT *, readable(applied_at) AS applied FROM include(normalized_candidates)) AS c
LEFT JOIN (SELECT * FROM include(timed_events) WHERE step = 'hired') AS e
    ON e.candidate_id = c.candidate_id AND entered >= applied
WHERE applied IS NOT NULL
GROUP BY ALL
