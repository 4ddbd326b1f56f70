WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS holders, count(DISTINCT candidate_id) OVER () AS n
    FROM include(held_skills)
    QUALIFY holders >= 5 AND holders * 200 >= n
),
pairs AS (
    SELECT a.candidate_id, a.n, [a.skill, b.skill] AS members, (a.holders / a.n) * (b.holders / a.n) AS chance
    FROM held AS a JOIN held AS b ON b.candidate_id = a.candidate_id AND b.skill > a.skill
),
combinations AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT p.candidate_id, p.n, members || [c.skill], chance * (c.holders / p.n)
    FROM pairs AS p JOIN held AS c ON c.candidate_id = p.candidate_id AND c.skill > members[2]
)
SELECT
    array_to_string(members, ',') AS skills,
    len(members)::INT AS set_size,
    count(*) AS n_candidates,
    count(*) / n / chance AS lift
FROM combinations
GROUP BY members, n, chance
HAVING count(*) >= 5 AND count(*) * 200 >= n
