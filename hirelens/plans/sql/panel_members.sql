SELECT candidate_id FROM include(candidate_labels) WHERE 'Panel' IN labels
