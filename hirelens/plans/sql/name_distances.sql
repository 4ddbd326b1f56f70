-- The edit distance of every two names with the same employer and role. DuckDB's levenshtein counts bytes,
-- so each pair is first respelled with one ASCII character per distinct code point.
WITH people AS (
    SELECT
        candidate_id, string_split(lower(full_name), '') AS letters,
        lower(current_company) AS company, lower(target_role) AS role
    FROM include(normalized_candidates)
    WHERE '' NOT IN (full_name, current_company, target_role)
),
pairs AS (
    SELECT a.candidate_id, b.candidate_id AS match_id, a.letters, b.letters AS other_letters,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b USING (company, role)
    WHERE b.candidate_id < a.candidate_id
)
SELECT
    candidate_id,
    match_id,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other_letters], '')
    )::INT AS edits
FROM pairs
