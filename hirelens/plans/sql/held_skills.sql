SELECT DISTINCT candidate_id, lower(stripped(piece)) AS skill
FROM (SELECT candidate_id, unnest(string_split(skills_text, ',')) AS piece FROM candidates)
WHERE skill <> ''
