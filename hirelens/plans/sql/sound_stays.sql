SELECT *, elapsed(entered, exited) AS seconds
FROM include(timed_events)
WHERE active_no IS NOT NULL AND exited >= entered
