SELECT * EXCLUDE (as_of, weight, cents) FROM (${parts/stored_scores})
