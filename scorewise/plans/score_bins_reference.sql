-- Ten rank bins with bin = ceil((rank - 1) * 10 / N); the top row of each group gets no bin.
WITH ranked AS (
  SELECT score_id, model_name, split,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, score_id) AS rk,
         count(*) OVER (PARTITION BY model_name, split) AS n
  FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1))
SELECT score_id, model_name, split,
       CAST(CASE WHEN rk > 1 THEN ((rk - 1) * 10 + n - 1) // n END AS INTEGER) AS bin
FROM ranked
