SELECT * FROM prepare_scoring_table
