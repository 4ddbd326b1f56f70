SELECT
    candidate_id,
    count(DISTINCT interviewer) AS n_interviewers,
    count(*) AS n_scores,
    avg(score) AS avg_score,
    min(score) AS min_score,
    max(score) AS max_score,
    first(subject ORDER BY subject_mean, subject) AS weakest_competency
FROM (SELECT *, avg(score) OVER (PARTITION BY candidate_id, subject) AS subject_mean FROM include(final_scores))
GROUP BY ALL
