SELECT
    record_id,
    malformed,
    id['candidate_id'] AS candidate_id,
    field['full_name'] AS full_name,
    field['target_role'] AS target_role,
    field['current_company'] AS current_company,
    field['location'] AS location,
    CASE WHEN regexp_full_match(field['years_experience'], number)
        AND isfinite(try_cast(field['years_experience'] AS DOUBLE))
        THEN try_cast(field['years_experience'] AS DOUBLE) END AS years_experience,
    field['source_channel'] AS source_channel,
    field['skills_text'] AS skills_text,
    CASE WHEN regexp_full_match(field['compensation_expectation'], number)
        AND isfinite(try_cast(field['compensation_expectation'] AS DOUBLE))
        THEN try_cast(field['compensation_expectation'] AS DOUBLE) END AS compensation_expectation,
    field['current_stage'] AS current_stage,
    field['owner'] AS owner,
    field['applied_at'] AS applied_at
FROM (SELECT *, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS number FROM include(split_records))
WHERE table_name = 'candidates'
