-- The test confusion matrix normalised so each actual class's row sums to 1.
WITH test AS (
  SELECT model_name, label AS actual, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) AND split = 'test'),
classes AS (SELECT model_name, actual AS c FROM test UNION SELECT model_name, predicted FROM test),
cells AS (SELECT model_name, actual, predicted, count(*) AS n FROM test GROUP BY ALL),
matrix AS (
  SELECT a.model_name, a.c AS actual, b.c AS predicted, coalesce(x.n, 0) AS n
  FROM classes a JOIN classes b ON a.model_name = b.model_name
  LEFT JOIN cells x ON x.model_name = a.model_name AND x.actual = a.c AND x.predicted = b.c)
SELECT model_name, CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted,
       CASE WHEN sum(n) OVER (PARTITION BY model_name, actual) > 0
            THEN CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY model_name, actual) END AS rate
FROM matrix
