-- The last valid score of each candidate, interviewer and competency.
SELECT candidate_id, stripped(interviewer_name) AS interviewer, stripped(competency) AS subject, score
FROM scorecards
WHERE score BETWEEN 1 AND 5 AND interviewer <> '' AND subject <> ''
QUALIFY row_number() OVER (PARTITION BY candidate_id, interviewer, subject ORDER BY scorecard_id DESC) = 1
