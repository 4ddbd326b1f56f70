WITH submissions AS (
    SELECT DISTINCT
        candidate_id, stripped(interviewer_name) AS interviewer, interview_stage, readable(submitted_at) AS submitted
    FROM scorecards
    WHERE submitted IS NOT NULL
),
delays AS (
    SELECT s.*, min(elapsed(entered, submitted)) / 3600 AS hours
    FROM submissions AS s
    LEFT JOIN include(timed_events) AS e
        ON e.candidate_id = s.candidate_id AND stage_name = interview_stage AND entered <= submitted
    GROUP BY ALL
)
SELECT
    interviewer AS interviewer_name,
    count(*) AS n_submissions,
    count(*) - count(hours) AS n_unmatched,
    avg(hours) AS avg_hours,
    max(hours) AS max_hours
FROM delays
GROUP BY ALL
