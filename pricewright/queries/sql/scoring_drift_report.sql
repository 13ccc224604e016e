SELECT feature_name, train_mean, scoring_mean, train_stddev, train_missing_share, scoring_missing_share
FROM (
  SELECT
    feature_name,
    avg(amount) AS train_mean,
    stddev_pop(amount) AS train_stddev,
    avg((amount IS NULL)::INT) AS train_missing_share
  FROM training_numbers
  GROUP BY feature_name
)
FULL JOIN (
  SELECT feature_name, avg(amount) AS scoring_mean, avg((amount IS NULL)::INT) AS scoring_missing_share
  FROM scoring_numbers
  GROUP BY feature_name
) USING (feature_name)
