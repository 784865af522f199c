-- ROC points and AUC of each stored tree on training and held-out stays.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT model_name, node_id, left_child, right_child, split_feature, split_threshold,
         class_counts[1] AS c0, class_counts[2] AS c1
  FROM tree_nodes),
stays AS (
  SELECT DISTINCT encounter_id, readmitted_30d AS label, CASE WHEN encounter_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
         age, length_of_stay, CAST(prior_visits AS DOUBLE) AS prior_visits, lab_glucose, lab_creatinine
  FROM encounters WHERE readmitted_30d IN (0, 1)),
walk(encounter_id, model_name, node_id) AS (
  SELECT s.encounter_id, m.model_name, 0 FROM stays s CROSS JOIN (SELECT DISTINCT model_name FROM nodes) m
  UNION ALL
  SELECT w.encounter_id, w.model_name, CASE WHEN v.x <= n.split_threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
  JOIN stays s ON s.encounter_id = w.encounter_id
  CROSS JOIN LATERAL (SELECT CASE n.split_feature WHEN 'age' THEN s.age WHEN 'length_of_stay' THEN s.length_of_stay
                                  WHEN 'prior_visits' THEN s.prior_visits WHEN 'lab_glucose' THEN s.lab_glucose
                                  WHEN 'lab_creatinine' THEN s.lab_creatinine END AS x) v
  WHERE n.left_child <> -1 AND v.x IS NOT NULL AND n.split_threshold IS NOT NULL),
hist AS (
  SELECT w.model_name, s.split, n.c1 / (n.c0 + n.c1) AS score, count(*) FILTER (WHERE s.label = 1) AS pos,
         count(*) FILTER (WHERE s.label = 0) AS neg
  FROM walk w JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id JOIN stays s ON s.encounter_id = w.encounter_id
  WHERE n.left_child = -1 AND n.c0 + n.c1 > 0 GROUP BY ALL),
cum AS (
  SELECT *, sum(pos) OVER above AS tp, sum(neg) OVER above AS fp, sum(pos) OVER whole AS p_total, sum(neg) OVER whole AS q_total,
         lead(pos) OVER above AS next_pos, lead(neg) OVER above AS next_neg, row_number() OVER above AS rn
  FROM hist WINDOW whole AS (PARTITION BY model_name, split), above AS (PARTITION BY model_name, split ORDER BY score DESC)),
auc AS (
  SELECT model_name, split, CASE WHEN max(p_total) > 0 AND max(q_total) > 0
         THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(p_total) * max(q_total)) END AS auc
  FROM cum GROUP BY ALL),
points AS (
  SELECT model_name, split, score AS threshold, CASE WHEN q_total > 0 THEN CAST(fp AS DOUBLE) / q_total END AS fpr,
         CASE WHEN p_total > 0 THEN CAST(tp AS DOUBLE) / p_total END AS tpr
  FROM cum WHERE rn = 1 OR next_pos IS NULL OR NOT (pos = next_pos AND neg = next_neg)
  UNION ALL
  SELECT model_name, split, max(score) + 1, 0.0, 0.0 FROM hist GROUP BY ALL)
SELECT p.model_name, p.split, p.threshold, p.fpr, p.tpr, a.auc
FROM points p JOIN auc a ON a.model_name = p.model_name AND a.split = p.split
