-- Manifest of the evaluation report: deciles (10 rows) and lift (100 rows) per (model_name, split) with
-- usable rows, and per model the leaf comparison, one row per distinct usable training score.
WITH usable AS (
  SELECT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
groups AS (SELECT DISTINCT model_name, split FROM usable)
SELECT model_name, split, 'deciles' AS report, CAST(10 AS BIGINT) AS rows FROM groups
UNION ALL
SELECT model_name, split, 'lift', CAST(100 AS BIGINT) FROM groups
UNION ALL
SELECT m.model_name, 'test', 'leaves',
       CAST((SELECT count(DISTINCT score) FROM usable u WHERE u.model_name = m.model_name AND u.split = 'train') AS BIGINT)
FROM (SELECT DISTINCT model_name FROM usable) m
