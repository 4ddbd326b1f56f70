WITH stays AS (
    SELECT event_id, stripped(owner) AS name, entered, coalesce(exited, TIMESTAMP 'infinity') AS until
    FROM include(timed_events)
    WHERE active_no IS NOT NULL AND entered IS NOT NULL AND (is_open OR exited > entered) AND name <> ''
),
loads AS (
    SELECT a.name, a.entered, count(*) AS running
    FROM stays AS a JOIN stays AS b ON b.name = a.name AND b.entered <= a.entered AND b.until > a.entered
    GROUP BY a.event_id, a.name, a.entered
)
SELECT
    name AS owner,
    count(*) AS n_stays,
    max(running) AS peak_load,
    first(entered ORDER BY running DESC, entered) AS peak_at
FROM loads
GROUP BY name
