-- Rank 1..N of each usable scored row within (model_name, split): score descending, score_id ascending.
SELECT score_id, model_name, split, score, label,
       CAST(row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, score_id) AS BIGINT) AS rank
FROM model_scores
WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)
