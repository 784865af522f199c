-- Models ranked by held-out AUC, with test Gini and the train-test AUC gap.
WITH usable AS (
  SELECT * FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1) AND split IN ('train', 'test')),
hist AS (
  SELECT model_name, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM usable GROUP BY ALL),
cum AS (
  SELECT *,
         sum(pos) OVER (PARTITION BY model_name, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY model_name, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY model_name, split) AS p_total,
         sum(neg) OVER (PARTITION BY model_name, split) AS q_total,
         lead(pos) OVER (PARTITION BY model_name, split ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY model_name, split ORDER BY score DESC) AS next_neg,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC) AS rn
  FROM hist),
auc AS (
  SELECT model_name, split, CAST(max(p_total) AS BIGINT) AS positives, CAST(max(q_total) AS BIGINT) AS negatives,
         CASE WHEN max(p_total) > 0 AND max(q_total) > 0
              THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(p_total) * max(q_total)) END AS auc
  FROM cum GROUP BY ALL),
points AS (
  SELECT model_name, split, score AS threshold,
         CASE WHEN q_total > 0 THEN CAST(fp AS DOUBLE) / q_total END AS fpr,
         CASE WHEN p_total > 0 THEN CAST(tp AS DOUBLE) / p_total END AS tpr
  FROM cum WHERE rn = 1 OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg)
  UNION ALL
  SELECT model_name, split, max(score) + 1, 0.0, 0.0 FROM hist GROUP BY ALL)
, wide AS (
  SELECT m.model_name,
         max(a.auc) FILTER (WHERE a.split = 'train') AS auc_train,
         max(a.auc) FILTER (WHERE a.split = 'test') AS auc_test
  FROM (SELECT DISTINCT model_name FROM model_scores) m LEFT JOIN auc a ON a.model_name = m.model_name
  GROUP BY m.model_name)
SELECT model_name, auc_train, auc_test, 2 * auc_test - 1 AS gini_test, auc_train - auc_test AS auc_gap,
       CAST(row_number() OVER (ORDER BY auc_test DESC NULLS LAST, model_name) AS INTEGER) AS place
FROM wide
