SELECT 'mean' AS kind, feature_name AS column_name, '' AS entry, mean_value AS amount FROM column_means
UNION ALL SELECT 'mode', column_name, mode_value, n_mode FROM column_modes
UNION ALL SELECT 'code', column_name, category, code FROM category_dictionary
UNION ALL SELECT 'idf', text_column, term, idf FROM tfidf_fit
