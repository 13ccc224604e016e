SELECT drug_id, nullif(price::VARCHAR, 'nan')::DOUBLE AS price FROM drugs_train
