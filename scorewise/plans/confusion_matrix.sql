-- Test-split counts of actual against predicted class (score > 0.5) per model, over all pairs of classes seen.
WITH test AS (
  SELECT model_name, label AS actual, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) AND split = 'test'),
classes AS (SELECT model_name, actual AS c FROM test UNION SELECT model_name, predicted FROM test),
cells AS (SELECT model_name, actual, predicted, count(*) AS n FROM test GROUP BY ALL)
SELECT a.model_name, CAST(a.c AS INTEGER) AS actual, CAST(b.c AS INTEGER) AS predicted,
       CAST(coalesce(x.n, 0) AS BIGINT) AS n
FROM classes a JOIN classes b ON a.model_name = b.model_name
LEFT JOIN cells x ON x.model_name = a.model_name AND x.actual = a.c AND x.predicted = b.c
