-- AUC of each cross-validation fold's held-out train scores, with the model's mean and population std.
WITH usable AS (
  SELECT * FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) AND split = 'train' AND cv_fold IS NOT NULL),
hist AS (
  SELECT model_name, cv_fold, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM usable GROUP BY ALL),
cum AS (
  SELECT *,
         sum(pos) OVER (PARTITION BY model_name, cv_fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY model_name, cv_fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY model_name, cv_fold) AS p_total,
         sum(neg) OVER (PARTITION BY model_name, cv_fold) AS q_total,
         lead(pos) OVER (PARTITION BY model_name, cv_fold ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY model_name, cv_fold ORDER BY score DESC) AS next_neg,
         row_number() OVER (PARTITION BY model_name, cv_fold ORDER BY score DESC) AS rn
  FROM hist),
auc AS (
  SELECT model_name, cv_fold, CAST(max(p_total) AS BIGINT) AS positives, CAST(max(q_total) AS BIGINT) AS negatives,
         CASE WHEN max(p_total) > 0 AND max(q_total) > 0
              THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(p_total) * max(q_total)) END AS auc
  FROM cum GROUP BY ALL),
points AS (
  SELECT model_name, cv_fold, score AS threshold,
         CASE WHEN q_total > 0 THEN CAST(fp AS DOUBLE) / q_total END AS fpr,
         CASE WHEN p_total > 0 THEN CAST(tp AS DOUBLE) / p_total END AS tpr
  FROM cum WHERE rn = 1 OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg)
  UNION ALL
  SELECT model_name, cv_fold, max(score) + 1, 0.0, 0.0 FROM hist GROUP BY ALL)
SELECT model_name, CAST(cv_fold AS INTEGER) AS cv_fold, auc,
       avg(auc) OVER (PARTITION BY model_name) AS mean_auc,
       stddev_pop(auc) OVER (PARTITION BY model_name) AS std_auc
FROM auc
