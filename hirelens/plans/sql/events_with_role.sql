SELECT candidate_id, e.* EXCLUDE (candidate_id), target_role
FROM stage_events AS e JOIN candidates USING (candidate_id)
