SELECT * REPLACE (
    stripped(full_name) AS full_name,
    stripped(target_role) AS target_role,
    stripped(current_company) AS current_company,
    stripped(location) AS location,
    stripped(source_channel) AS source_channel,
    stripped(skills_text) AS skills_text,
    stripped(current_stage) AS current_stage,
    stripped(owner) AS owner
)
FROM candidates
