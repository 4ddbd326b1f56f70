SELECT * REPLACE (stripped(stage_name) AS stage_name, stripped(outcome) AS outcome, stripped(owner) AS owner)
FROM stage_events
