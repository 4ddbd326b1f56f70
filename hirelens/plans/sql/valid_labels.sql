SELECT unnest([
    'Sourced', 'Contacted', 'Recruiter Screen', 'Hiring Manager', 'Panel', 'Offer', 'Hired', 'Rejected', 'Withdrawn'
]) AS stage_name
