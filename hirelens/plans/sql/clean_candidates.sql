SELECT * REPLACE (
    years_experience::DOUBLE AS years_experience,
    compensation_expectation::DOUBLE AS compensation_expectation
)
FROM include(normalized_candidates)
QUALIFY row_number() OVER (PARTITION BY full_name, current_company, target_role ORDER BY candidate_id) = 1
