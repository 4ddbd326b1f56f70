SELECT * FROM include(normalized_events) WHERE stage_name NOT IN include(valid_labels)
