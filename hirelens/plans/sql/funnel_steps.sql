SELECT *
FROM (
    VALUES (1, 'sourced'), (2, 'contacted'), (3, 'screen'), (4, 'interview'), (5, 'offer'), (6, 'hired')
) AS steps (step_no, step)
