WITH findings AS (
    SELECT check_name FROM include(hygiene_worklist)
    UNION ALL SELECT 'duplicate_candidates' FROM include(duplicate_groups)
    UNION ALL SELECT 'hired_without_offer' FROM include(missing_prerequisites) WHERE step = 'hired'
    UNION ALL SELECT 'panel_without_scorecard' FROM include(candidate_labels) WHERE 'Panel' IN labels AND NOT scored
),
checks AS (
    SELECT unnest([
        'missing_owner', 'missing_target_role', 'missing_current_stage', 'duplicate_candidates',
        'invalid_stage_labels', 'stage_date_issues_exited_le_entered', 'hired_without_offer',
        'panel_without_scorecard'
    ]) AS check_name
)
SELECT check_name, count(findings.check_name) AS n
FROM checks
LEFT JOIN findings USING (check_name)
GROUP BY ALL
