-- Each stay's way through each tree: the change of the positive share at every step, added up by the feature asked.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT model_name, node_id, left_child, right_child, split_feature, split_threshold,
         CASE WHEN class_counts[1] + class_counts[2] > 0 THEN class_counts[2] / (class_counts[1] + class_counts[2]) END AS rate
  FROM tree_nodes),
stays AS (
  SELECT encounter_id, any_value(age) AS age, any_value(length_of_stay) AS length_of_stay,
         any_value(prior_visits) AS prior_visits, any_value(lab_glucose) AS lab_glucose,
         any_value(lab_creatinine) AS lab_creatinine
  FROM encounters GROUP BY encounter_id),
walk(encounter_id, model_name, node_id, feature, change) AS (
  SELECT s.encounter_id, n.model_name, 0, NULL::VARCHAR, 0::DOUBLE FROM stays s CROSS JOIN nodes n WHERE n.node_id = 0
  UNION ALL
  SELECT w.encounter_id, w.model_name, c.node_id, n.split_feature, c.rate - n.rate
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
  JOIN stays s ON s.encounter_id = w.encounter_id
  CROSS JOIN LATERAL (SELECT CASE n.split_feature WHEN 'age' THEN s.age WHEN 'length_of_stay' THEN s.length_of_stay
                                  WHEN 'prior_visits' THEN CAST(s.prior_visits AS DOUBLE)
                                  WHEN 'lab_glucose' THEN s.lab_glucose WHEN 'lab_creatinine' THEN s.lab_creatinine
                             END AS x) v
  JOIN nodes c ON c.model_name = n.model_name
              AND c.node_id = CASE WHEN v.x <= n.split_threshold THEN n.left_child ELSE n.right_child END
  WHERE n.left_child <> -1 AND v.x IS NOT NULL AND n.split_threshold IS NOT NULL),
complete AS (
  SELECT w.encounter_id, w.model_name, max(CASE WHEN n.node_id = 0 THEN n.rate END) AS base_score,
         max(CASE WHEN n.left_child = -1 THEN n.rate END) AS score
  FROM walk w JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
  GROUP BY w.encounter_id, w.model_name
  HAVING bool_or(n.left_child = -1) AND bool_and(n.rate IS NOT NULL))
SELECT w.encounter_id, w.model_name, w.feature, sum(w.change) AS contribution, any_value(c.base_score) AS base_score,
       any_value(c.score) AS score
FROM walk w JOIN complete c ON c.encounter_id = w.encounter_id AND c.model_name = w.model_name
WHERE w.feature IS NOT NULL
GROUP BY w.encounter_id, w.model_name, w.feature
