SELECT * FROM include(original_ids) WHERE candidate_id <> original_id
