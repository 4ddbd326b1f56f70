-- Each event with its times read, its funnel step, and the position of an active label.
SELECT
    *,
    readable(entered_stage_at) AS entered,
    readable(exited_stage_at) AS exited,
    coalesce(exited_stage_at, '') = '' AS is_open,
    CASE stage_name
        WHEN 'Sourced' THEN 'sourced'
        WHEN 'Contacted' THEN 'contacted'
        WHEN 'Recruiter Screen' THEN 'screen'
        WHEN 'Hiring Manager' THEN 'interview'
        WHEN 'Panel' THEN 'interview'
        WHEN 'Offer' THEN 'offer'
        WHEN 'Hired' THEN 'hired'
        WHEN 'Rejected' THEN 'rejected'
        WHEN 'Withdrawn' THEN 'withdrawn'
    END AS step,
    list_position(
        ['Sourced', 'Contacted', 'Recruiter Screen', 'Hiring Manager', 'Panel', 'Offer'], stage_name
    ) AS active_no
FROM stage_events
