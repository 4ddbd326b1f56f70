SELECT * FROM stage_events WHERE stage_name <> 'InvalidStage'
