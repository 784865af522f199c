-- Test-split confusion counts per model at cut-offs 0.1 to 0.9; a row is positive when score > cut-off.
WITH test AS (
  SELECT model_name, score, label FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) AND split = 'test'),
cuts AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold)
SELECT t.model_name, c.threshold,
       CAST(count(*) FILTER (WHERE t.score > c.threshold AND t.label = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE t.score > c.threshold AND t.label = 0) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE t.score <= c.threshold AND t.label = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE t.score <= c.threshold AND t.label = 1) AS BIGINT) AS fn
FROM test t CROSS JOIN cuts c
GROUP BY t.model_name, c.threshold
