SELECT drug_id, if(split_name = 'test', 'test', 'train') AS split_name, n_rows
FROM validation_split
