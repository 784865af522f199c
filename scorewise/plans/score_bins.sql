-- Ten equal-width rank bins per (model_name, split): bin = ceil(rank * 10 / N).
WITH ranked AS (
  SELECT score_id, model_name, split,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, score_id) AS rk,
         count(*) OVER (PARTITION BY model_name, split) AS n
  FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1))
SELECT score_id, model_name, split, CAST((rk * 10 + n - 1) // n AS INTEGER) AS bin
FROM ranked
