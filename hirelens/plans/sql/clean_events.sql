SELECT * FROM include(normalized_events) WHERE stage_name IN include(valid_labels)
