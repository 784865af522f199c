-- The leaf comparison a training run stores and exports: training leaves against test outcomes.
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
SELECT p.model_name, p.train_probability_1, CAST(p.train_0 AS BIGINT) AS train_0, CAST(p.train_1 AS BIGINT) AS train_1,
       CAST(p.total_train AS BIGINT) AS total_train, p.train_proportions,
       CAST(o.test_0 AS BIGINT) AS test_0, CAST(o.test_1 AS BIGINT) AS test_1, CAST(o.total_test AS BIGINT) AS total_test,
       o.test_probability_1, o.test_proportions,
       CASE WHEN o.test_probability_1 = 0 THEN 0.0 ELSE p.train_probability_1 / o.test_probability_1 * 100 END AS train_vs_test
FROM profile_share p LEFT JOIN outcome_share o ON o.model_name = p.model_name AND o.score = p.train_probability_1
