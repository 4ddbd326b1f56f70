WITH reach AS (
    SELECT
        count(*) FILTER ('Offer' IN labels) AS offers,
        count(*) FILTER ('Hired' IN labels) AS hired,
        count(*) FILTER ('Rejected' IN labels) AS rejected,
        count(*) FILTER ('Withdrawn' IN labels) AS withdrawn,
        count(*) FILTER ('Panel' IN labels) AS panels,
        count(*) FILTER ('Panel' IN labels AND scored) AS scored_panels
    FROM include(candidate_labels)
)
SELECT 'open_roles' AS metric, count(*) FILTER (status = 'Open')::DOUBLE AS value FROM job_roles
UNION ALL SELECT 'total_candidates', count(*) FROM candidates
UNION ALL SELECT 'offers', offers FROM reach
UNION ALL SELECT 'hired', hired FROM reach
UNION ALL SELECT 'rejected', rejected FROM reach
UNION ALL SELECT 'withdrawn', withdrawn FROM reach
UNION ALL SELECT 'offer_acceptance_rate', rate(hired, offers) FROM reach
UNION ALL SELECT 'stale_candidates_gt_7d', count(DISTINCT candidate_id) FROM include(stage_aging_report)
UNION ALL SELECT 'invalid_stage_events', count(*) FILTER (stage_name = 'InvalidStage') FROM stage_events
UNION ALL SELECT 'panel_candidates', panels FROM reach
UNION ALL SELECT 'scorecard_completion_rate', rate(scored_panels, panels) FROM reach
