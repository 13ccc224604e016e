SELECT * EXCLUDE (n_copies) FROM dedup_packaging
