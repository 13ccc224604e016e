-- One row for each numeric cell of the training rows.
SELECT feature_name, amount
FROM prepare_training_table
UNPIVOT INCLUDE NULLS (amount FOR feature_name IN (COLUMNS('cycle$|^label_|^count_|^reimbursement_rate$')))
