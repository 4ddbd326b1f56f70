WITH flagged AS (
    SELECT
        event_id,
        candidate_id,
        row_number() OVER (PARTITION BY candidate_id, stage_name, entered ORDER BY event_id) > 1 AS repeat,
        max(exited) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > entered AS overlap,
        lag(exited) OVER history < entered AS gap,
        lag(stage_name) OVER history IN ('Hired', 'Rejected', 'Withdrawn') AS after_terminal,
        active_no < lag(active_no) OVER history AS backward
    FROM include(timed_events)
    WHERE entered IS NOT NULL
    WINDOW history AS (PARTITION BY candidate_id ORDER BY entered, event_id)
)
SELECT event_id, anomaly, candidate_id
FROM flagged UNPIVOT (applies FOR anomaly IN (repeat, overlap, gap, after_terminal, backward))
WHERE applies
