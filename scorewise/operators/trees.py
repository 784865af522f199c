"""Stored decision trees as node tables: scoring whole tables and pruning by rarest class.

A tree is a table of nodes ``(model_name, node_id, left_child, right_child, split_feature,
split_threshold, class_counts)``; leaves have ``left_child = -1``.

A fitted tree is a model, not data: its size does not grow with the rows it scores. When the
node table is small (checked by counting it), every tree is compiled into one nested
``CASE WHEN`` column expression and scoring is a single projection inside whole-stage
codegen, for batch and streaming inputs alike. Larger node tables are scored by walking every
row one level per step with a join against the node table (broadcast after its size is
checked), a chain of map-side hash joins with no shuffle of the scored rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators.ranking import broadcast_if_small

NODE_COLUMNS = ["model_name", "node_id", "left_child", "right_child", "split_feature", "split_threshold",
                "class_counts"]


def clean_nodes(nodes: DataFrame) -> DataFrame:
    """One row per (model, node); repeated node rows are copies of each other."""
    return nodes.select(*NODE_COLUMNS).dropDuplicates(["model_name", "node_id"])


def _stop(threshold: float | None) -> Column:
    leaf = F.col("left_child") == -1
    if threshold is None:
        return leaf
    rarest = F.least(F.col("class_counts")[0], F.col("class_counts")[1])
    return leaf | (rarest < F.lit(float(threshold)))


def tree_depth(spark: SparkSession, nodes: DataFrame) -> int:
    """Largest root-to-leaf depth over all trees (edges), found with a recursive query."""
    view = f"tree_nodes_{uuid.uuid4().hex[:10]}"
    nodes.createOrReplaceTempView(view)
    try:
        depth = spark.sql(f"""
            WITH RECURSIVE walk(model_name, node_id, depth) AS (
              SELECT model_name, node_id, 0 FROM {view} WHERE node_id = 0
              UNION ALL
              SELECT w.model_name, c.child, w.depth + 1
              FROM walk w
              JOIN (SELECT model_name, node_id, explode(array(left_child, right_child)) AS child
                    FROM {view} WHERE left_child <> -1) c
                ON c.model_name = w.model_name AND c.node_id = w.node_id
            )
            SELECT max(depth) AS depth FROM walk""").first()["depth"]
    finally:
        spark.catalog.dropTempView(view)
    return int(depth or 0)


# Node tables up to this many rows are compiled into column expressions.
MAX_COMPILED_NODES = 20_000


def _is_stop(node, threshold: float | None) -> bool:
    if node["left_child"] == -1:
        return True
    known = [c for c in (node["class_counts"] or [])[:2] if c is not None]
    return threshold is not None and bool(known) and min(known) < threshold


def _leaf_score(counts) -> float | None:
    if counts is None or len(counts) < 2 or counts[0] is None or counts[1] is None:
        return None
    total = counts[0] + counts[1]
    return counts[1] / total if total > 0 else None


def _sql_string(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(x: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST({float(x)!r} AS DOUBLE)"


def compile_tree(tree_nodes: dict, features: Sequence[str], prune_threshold: float | None = None) -> tuple[str, str]:
    """One tree (``node_id -> node row``) as SQL: a leaf-id expression and the leaf scores.

    The tree is laid out as literal arrays indexed by node id (split feature, threshold,
    children; a pruned or leaf node has no children) and every row walks it with one
    ``aggregate`` over as many steps as the tree is deep. The expression has the same size
    whatever the tree, and Spark parses the flat literals quickly. A split on a missing or
    unknown feature reads a NULL value (the row gets no leaf); a missing threshold compares as
    unknown, so the row goes right; a child without a node row ends the walk with no leaf.
    """
    position = {f: i for i, f in enumerate(features)}
    unknown = len(features)                        # slot holding NULL: a split on no known feature
    size = max(max(tree_nodes), *[max(n["left_child"], n["right_child"]) for n in tree_nodes.values()]) + 1
    feat, thr, left, right, score = (["0"] * size, ["CAST(0 AS DOUBLE)"] * size, ["-1"] * size, ["-1"] * size,
                                     ["CAST(NULL AS DOUBLE)"] * size)
    depth, stack = 0, [(0, 0)]
    while stack:                                   # walk the reachable nodes from the root
        nid, level = stack.pop()
        depth = max(depth, level)
        node = tree_nodes[nid]
        if _is_stop(node, prune_threshold):
            score[nid] = _sql_double(_leaf_score(node["class_counts"]))
            continue
        feat[nid] = str(position.get(node["split_feature"], unknown))
        thr[nid] = _sql_double(node["split_threshold"])
        for side, child in ((left, node["left_child"]), (right, node["right_child"])):
            side[nid] = str(int(child)) if child in tree_nodes else "CAST(NULL AS INT)"
            if child in tree_nodes:
                stack.append((child, level + 1))
    values = "array(" + ", ".join([f"CAST(`{f}` AS DOUBLE)" for f in features] + ["CAST(NULL AS DOUBLE)"]) + ")"
    arr = {"f": feat, "t": thr, "l": left, "r": right}
    lit = {k: "array(" + ", ".join(v) + ")" for k, v in arr.items()}
    step = (f"CASE WHEN n IS NULL OR {lit['l']}[n] = -1 THEN n "
            f"WHEN {values}[{lit['f']}[n]] IS NULL THEN CAST(NULL AS INT) "
            f"WHEN {values}[{lit['f']}[n]] <= {lit['t']}[n] THEN {lit['l']}[n] ELSE {lit['r']}[n] END")
    leaf = f"aggregate(sequence(1, {max(depth, 1)}), 0, (n, i) -> {step})" if depth > 0 else "0"
    return f"CAST({leaf} AS INT)", "array(" + ", ".join(score) + ")"


def score_with_trees(rows: DataFrame, nodes: DataFrame, features: Sequence[str], id_col: str = "encounter_id",
                     prune_threshold: float | None = None) -> DataFrame:
    """Score every row with every tree of ``nodes``: one row per (row, tree) with leaf_node and score.

    At an inner node a row goes left when its ``split_feature`` value is at most the threshold,
    else right; a NULL value stops the walk with a NULL leaf and score. With
    ``prune_threshold`` a node whose rarest class count is below it acts as a leaf, which is
    scoring with the tree pruned at that threshold. ``score = count_1 / (count_0 + count_1)``.
    """
    nodes = clean_nodes(nodes)
    if nodes.count() > MAX_COMPILED_NODES:
        return _walk_with_joins(rows, nodes, features, id_col, prune_threshold)
    trees: dict[str, dict[int, object]] = {}
    for r in nodes.collect():                      # bounded by the check above
        trees.setdefault(r["model_name"], {})[r["node_id"]] = r
    leaves, maps = [], []
    for model, tree in sorted(trees.items()):
        leaf_sql, score_sql = compile_tree(tree, features, prune_threshold)
        leaves.append(f"named_struct('model_name', {_sql_string(model)}, 'leaf_node', {leaf_sql})")
        maps.append(f"{_sql_string(model)}, {score_sql}")
    if not leaves:
        return rows.sparkSession.createDataFrame([], f"{id_col} long, model_name string, leaf_node int, score double")
    per_tree = rows.select(id_col, F.expr(f"inline(array({', '.join(leaves)}))"))
    scores = F.expr(f"map({', '.join(maps)})")     # model -> leaf scores indexed by node id
    return per_tree.select(id_col, "model_name", "leaf_node",
                           F.try_element_at(F.try_element_at(scores, F.col("model_name")),
                                            F.col("leaf_node") + 1).alias("score"))


def _walk_with_joins(rows: DataFrame, nodes: DataFrame, features: Sequence[str], id_col: str,
                     prune_threshold: float | None) -> DataFrame:
    """Score by joining every row with its current node once per tree level."""
    spark = rows.sparkSession
    models = [r["model_name"] for r in nodes.select("model_name").distinct().collect()]
    depth = tree_depth(spark, nodes)
    node_side = broadcast_if_small(nodes.select(
        "model_name", F.col("node_id").alias("_node"), "left_child", "right_child", "split_feature",
        "split_threshold", "class_counts"))

    walk = rows.select(id_col, *features).withColumn(
        "model_name", F.explode(F.array(*[F.lit(m) for m in models]))).withColumn("_node", F.lit(0))
    value = None
    for f in features:
        value = (F.when(F.col("split_feature") == f, F.col(f).cast("double")) if value is None
                 else value.when(F.col("split_feature") == f, F.col(f).cast("double")))
    for _ in range(depth):
        step = walk.join(node_side, ["model_name", "_node"], "left")
        nxt = (F.when(F.col("_node").isNull(), F.lit(None))
               .when(_stop(prune_threshold), F.col("_node"))
               .when(value.isNull(), F.lit(None))
               .when(value <= F.col("split_threshold"), F.col("left_child"))
               .otherwise(F.col("right_child")))
        walk = step.select(id_col, *features, "model_name", nxt.cast("int").alias("_node"))
    final = walk.join(node_side, ["model_name", "_node"], "left")
    c0, c1 = F.col("class_counts")[0], F.col("class_counts")[1]
    return final.select(id_col, "model_name", F.col("_node").alias("leaf_node"),
                        F.try_divide(c1, c0 + c1).alias("score"))


def pruned_leaves(nodes: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Leaves of every tree pruned at each threshold: (model, threshold, node, counts, probability).

    Pruning walks down from the root; a node whose smaller class count is strictly below the
    threshold becomes a leaf and its subtree is cut.
    """
    spark = nodes.sparkSession
    nodes = clean_nodes(nodes)
    view = f"tree_nodes_{uuid.uuid4().hex[:10]}"
    nodes.createOrReplaceTempView(view)
    ts = ", ".join(f"CAST({float(t)!r} AS DOUBLE)" for t in thresholds)
    rarest = "least(class_counts[0], class_counts[1])"
    leaves = spark.sql(f"""
        WITH RECURSIVE walk(model_name, threshold, node_id) AS (
          SELECT model_name, explode(array({ts})) AS threshold, node_id FROM {view} WHERE node_id = 0
          UNION ALL
          SELECT w.model_name, w.threshold, c.child
          FROM walk w
          JOIN (SELECT model_name, node_id, {rarest} AS rarest,
                       explode(array(left_child, right_child)) AS child
                FROM {view} WHERE left_child <> -1) c
            ON c.model_name = w.model_name AND c.node_id = w.node_id
          WHERE c.rarest >= w.threshold
        )
        SELECT w.model_name, w.threshold, w.node_id,
               n.class_counts[0] AS count_0, n.class_counts[1] AS count_1,
               try_divide(n.class_counts[1], n.class_counts[0] + n.class_counts[1]) AS probability
        FROM walk w JOIN {view} n ON n.model_name = w.model_name AND n.node_id = w.node_id
        WHERE n.left_child = -1 OR {rarest.replace('class_counts', 'n.class_counts')} < w.threshold""")
    return leaves.select("model_name", "threshold", F.col("node_id").cast("int"), "count_0", "count_1",
                         "probability")
