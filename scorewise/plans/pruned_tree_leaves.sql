-- Leaves of each stored tree pruned at rarest-class thresholds 0, 50, 500 and 5000: walking down from the root,
-- a node whose smaller class count is below the threshold becomes a leaf.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT model_name, node_id, left_child, right_child, class_counts[1] AS c0, class_counts[2] AS c1
  FROM tree_nodes),
walk(model_name, threshold, node_id) AS (
  SELECT model_name, t.threshold, node_id
  FROM nodes CROSS JOIN (SELECT unnest([0.0, 50.0, 500.0, 5000.0]::DOUBLE[]) AS threshold) t
  WHERE node_id = 0
  UNION ALL
  SELECT w.model_name, w.threshold, c.child
  FROM walk w
  JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
  CROSS JOIN LATERAL (SELECT unnest([n.left_child, n.right_child]) AS child) c
  WHERE n.left_child <> -1 AND least(n.c0, n.c1) >= w.threshold)
SELECT w.model_name, w.threshold, CAST(w.node_id AS INTEGER) AS node_id, n.c0 AS count_0, n.c1 AS count_1,
       CASE WHEN n.c0 + n.c1 > 0 THEN n.c1 / (n.c0 + n.c1) END AS probability
FROM walk w JOIN nodes n ON n.model_name = w.model_name AND n.node_id = w.node_id
WHERE n.left_child = -1 OR least(n.c0, n.c1) < w.threshold
