-- The training leaf profile as stored for later batches: the same rows as the profile itself.
WITH usable AS (
  SELECT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
profile AS (
  SELECT model_name, score AS train_probability_1,
         count(*) FILTER (WHERE label = 0) AS train_0, count(*) FILTER (WHERE label = 1) AS train_1, count(*) AS total_train
  FROM usable WHERE split = 'train' GROUP BY model_name, score),
profile_share AS (
  SELECT *, CAST(total_train AS DOUBLE) / sum(total_train) OVER (PARTITION BY model_name) AS train_proportions FROM profile),
outcomes AS (
  SELECT model_name, score,
         count(*) FILTER (WHERE label = 0) AS test_0, count(*) FILTER (WHERE label = 1) AS test_1, count(*) AS total_test
  FROM usable WHERE split = 'test' GROUP BY model_name, score),
outcome_share AS (
  SELECT *, CAST(test_1 AS DOUBLE) / total_test AS test_probability_1,
         CAST(total_test AS DOUBLE) / sum(total_test) OVER (PARTITION BY model_name) AS test_proportions
  FROM outcomes)
SELECT model_name, train_probability_1, CAST(train_0 AS BIGINT) AS train_0, CAST(train_1 AS BIGINT) AS train_1,
       CAST(total_train AS BIGINT) AS total_train, train_proportions
FROM profile_share
