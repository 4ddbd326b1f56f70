SELECT candidate_id FROM include(candidate_labels) WHERE 'Hired' IN labels AND 'Offer' NOT IN labels
