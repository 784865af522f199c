-- Every distinct stay rescored by each tree pruned where the rarest class count is under 500.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT model_name, node_id, left_child, right_child, split_feature, split_threshold,
         class_counts[1] AS c0, class_counts[2] AS c1
  FROM tree_nodes),
stays AS (
  SELECT encounter_id, any_value(age) AS age, any_value(length_of_stay) AS length_of_stay,
         any_value(prior_visits) AS prior_visits, any_value(lab_glucose) AS lab_glucose,
         any_value(lab_creatinine) AS lab_creatinine
  FROM encounters GROUP BY encounter_id),
walk(encounter_id, model_name, node_id) AS (
  SELECT s.encounter_id, m.model_name, 0 FROM stays s CROSS JOIN (SELECT DISTINCT model_name FROM nodes) m
  UNION ALL
  SELECT w.encounter_id, w.model_name,
         CASE WHEN v.x <= n.split_threshold THEN n.left_child ELSE n.right_child END
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
  JOIN stays s ON s.encounter_id = w.encounter_id
  CROSS JOIN LATERAL (SELECT CASE n.split_feature WHEN 'age' THEN s.age WHEN 'length_of_stay' THEN s.length_of_stay
                                  WHEN 'prior_visits' THEN CAST(s.prior_visits AS DOUBLE)
                                  WHEN 'lab_glucose' THEN s.lab_glucose WHEN 'lab_creatinine' THEN s.lab_creatinine
                             END AS x) v
  WHERE n.left_child <> -1 AND least(n.c0, n.c1) >= 500 AND v.x IS NOT NULL),
leaves AS (
  SELECT w.encounter_id, w.model_name, w.node_id, n.c0, n.c1
  FROM walk w JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
  WHERE n.left_child = -1 OR least(n.c0, n.c1) < 500)
SELECT s.encounter_id, m.model_name, CAST(l.node_id AS INTEGER) AS leaf_node,
       CASE WHEN l.c0 + l.c1 > 0 THEN l.c1 / (l.c0 + l.c1) END AS score
FROM stays s CROSS JOIN (SELECT DISTINCT model_name FROM nodes) m
LEFT JOIN leaves l ON l.encounter_id = s.encounter_id AND l.model_name = m.model_name
