-- Training leaves of each model against their held-out outcome rate per admission month end.
WITH usable AS (
  SELECT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
profile AS (
  SELECT model_name, score AS train_probability_1, count(*) AS total_train
  FROM usable WHERE split = 'train' GROUP BY model_name, score),
stays AS (SELECT DISTINCT encounter_id, CAST(last_day(admit_ts) AS DATE) AS month_end FROM encounters),
monthly AS (
  SELECT u.model_name, s.month_end, u.score,
         count(*) FILTER (WHERE u.label = 0) AS test_0, count(*) FILTER (WHERE u.label = 1) AS test_1,
         count(*) AS total_test
  FROM usable u JOIN stays s ON s.encounter_id = u.encounter_id
  WHERE u.split = 'test' GROUP BY u.model_name, s.month_end, u.score)
SELECT m.model_name, m.month_end, p.train_probability_1, CAST(p.total_train AS BIGINT) AS total_train,
       CAST(m.test_0 AS BIGINT) AS test_0, CAST(m.test_1 AS BIGINT) AS test_1, CAST(m.total_test AS BIGINT) AS total_test,
       CAST(m.test_1 AS DOUBLE) / m.total_test AS test_probability_1,
       CASE WHEN m.test_1 = 0 THEN 0.0 ELSE p.train_probability_1 / (CAST(m.test_1 AS DOUBLE) / m.total_test) * 100 END
         AS train_vs_test
FROM monthly m JOIN profile p ON p.model_name = m.model_name AND p.train_probability_1 = m.score
