WITH sheets AS (
    SELECT
        candidate_id,
        stripped(interviewer_name) AS interviewer,
        list(CASE WHEN score BETWEEN 1 AND 5 THEN stripped(competency) ELSE '' END) AS covered
    FROM scorecards
    GROUP BY ALL
),
gaps AS (
    SELECT *, [c FOR c IN ['Craft', 'Reasoning', 'Teamwork', 'Delivery', 'Clarity'] IF c NOT IN covered] AS missing
    FROM sheets
)
SELECT
    candidate_id,
    interviewer AS interviewer_name,
    len(missing)::INT AS n_missing,
    array_to_string(missing, ',') AS missing_competencies
FROM gaps
WHERE len(missing) > 0
