"""Explain stored decision trees: what each feature adds to a stay's score, and how scores move with one feature."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewise.operators.ranking import broadcast_if_small, checkpoint_reliably
from scorewise.operators.trees import clean_nodes, score_with_trees

MOST_NODES = 1_000_000


def leaf_contributions(nodes: DataFrame) -> DataFrame:
    """What every feature adds on the way to each leaf: ``model_name, leaf_node, feature, contribution, base_score, score``.

    A node's rate is its share of class 1. Each step credits the change of the rate to the feature that is asked.
    Leaves behind a node without counts, or behind a question without a feature or threshold, have no rows.
    """
    spark = nodes.sparkSession
    view = f"rated_nodes_{uuid.uuid4().hex[:10]}"
    counts = F.col("class_counts")
    clean_nodes(nodes).withColumn("rate", F.try_divide(counts[1], counts[0] + counts[1])).createOrReplaceTempView(view)
    return spark.sql(f"""
        WITH RECURSIVE walk(model_name, node_id, leaf, base_score, score, features, changes) AS (
          SELECT model_name, node_id, left_child = -1, rate, rate, CAST(array() AS array<string>), CAST(array() AS array<double>)
          FROM {view} WHERE node_id = 0 AND rate IS NOT NULL
          UNION ALL
          SELECT w.model_name, s.child, s.leaf, w.base_score, s.rate,
                 concat(w.features, array(s.split_feature)), concat(w.changes, array(s.rate - w.score))
          FROM walk w
          JOIN (SELECT p.model_name, p.node_id, p.split_feature, p.child, c.left_child = -1 AS leaf, c.rate
                FROM (SELECT *, explode(array(left_child, right_child)) AS child FROM {view}
                      WHERE left_child <> -1 AND split_feature IS NOT NULL AND split_threshold IS NOT NULL) p
                JOIN {view} c ON c.model_name = p.model_name AND c.node_id = p.child
                WHERE c.rate IS NOT NULL) s
            ON s.model_name = w.model_name AND s.node_id = w.node_id)
        SELECT model_name, node_id AS leaf_node, step.features AS feature, sum(step.changes) AS contribution, base_score, score
        FROM (SELECT *, explode(arrays_zip(features, changes)) AS step FROM walk WHERE leaf)
        GROUP BY ALL""")


def explain_scores(rows: DataFrame, nodes: DataFrame, features: Sequence[str], id_col: str = "encounter_id") -> DataFrame:
    """One row per row, tree and feature asked on its way: ``contribution``, with the tree's ``base_score`` and the ``score``.

    The contributions and the base score add up to the score. A way is fixed by its leaf, so rows are only scored and looked up.
    """
    reached = score_with_trees(rows, nodes, features, id_col).drop("score")
    return reached.join(broadcast_if_small(checkpoint_reliably(leaf_contributions(nodes))), ["model_name", "leaf_node"]).select(
        id_col, "model_name", "feature", "contribution", "base_score", "score")


def reachable_leaves(tree: dict, values: dict[str, np.ndarray], free: str, rows: int) -> Iterator[tuple[object, float, float, int]]:
    """Leaves that rows reach if ``free`` may take any value: the leaf, the range (low, high] of ``free``, the number of rows."""
    waiting = [(0, np.arange(rows), -np.inf, np.inf)]
    while waiting:
        number, members, low, high = waiting.pop()
        node = tree.get(number)
        if node is None or not len(members) or low >= high:
            continue
        feature, threshold = node["split_feature"], node["split_threshold"]
        if node["left_child"] == -1:
            yield node, low, high, len(members)
        elif feature is None or threshold is None:
            continue
        elif feature == free:
            waiting += [(node["left_child"], members, low, min(high, threshold)), (node["right_child"], members, max(low, threshold), high)]
        else:
            left = values[feature][members] <= threshold
            waiting += [(node["left_child"], members[left], low, high), (node["right_child"], members[~left], low, high)]


def feature_effects(rows: DataFrame, nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean score if one feature were the same for all rows: ``model_name, feature, threshold, mean_at, mean_above``.

    ``mean_at`` sets the feature to one of its thresholds, ``mean_above`` slightly higher. Rows that lack a feature of
    the tree don't count. Each row goes down a tree once per feature, to all leaves that the feature can lead it to;
    tasks return only how the sums change at each threshold. Trees are models and travel to every task.
    """
    nodes = clean_nodes(nodes)
    if nodes.count() > MOST_NODES:
        raise ValueError(f"trees of more than {MOST_NODES} nodes are too large to send to every task")
    trees: dict[str, dict[int, dict]] = defaultdict(dict)
    for node in nodes.collect():
        trees[node["model_name"]][node["node_id"]] = node.asDict()
    asked = {name: sorted({n["split_feature"] for n in tree.values()} - {None}) for name, tree in trees.items()}
    schema = "model_name string, feature string, threshold double, rows long, total double"

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, list] = defaultdict(lambda: [0, 0.0])
        for batch in batches:
            for name, tree in trees.items():
                if not set(asked[name]) <= set(features):
                    continue
                known = np.ones(batch.num_rows, bool)
                for feature in asked[name]:
                    known &= batch.column(features.index(feature)).is_valid().to_numpy(zero_copy_only=False)
                values = {f: batch.column(features.index(f)).to_numpy(zero_copy_only=False)[known] for f in asked[name]}
                for feature in asked[name]:
                    for leaf, low, high, count in reachable_leaves(tree, values, feature, int(known.sum())):
                        zero, one = leaf["class_counts"]
                        if zero + one > 0:
                            for edge, sign in ((low, count), (high, -count)):
                                change = sums[name, feature, edge]
                                change[0] += sign
                                change[1] += sign * one / (zero + one)
        if sums:
            yield pa.RecordBatch.from_pylist([dict(zip(("model_name", "feature", "threshold", "rows", "total"), (*key, *change)))
                                              for key, change in sums.items()])

    features = list(features)
    thresholds = nodes.where("split_feature IS NOT NULL AND split_threshold IS NOT NULL").select(
        "model_name", F.col("split_feature").alias("feature"), F.col("split_threshold").alias("threshold"),
        F.lit(0).cast("long").alias("rows"), F.lit(0.0).alias("total"))
    found = rows.select([F.col(f).cast("double").alias(f) for f in features]).mapInArrow(changes, schema)
    edges = found.unionByName(thresholds).groupBy("model_name", "feature", "threshold").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total"))  # one row per threshold
    upto = Window.partitionBy("model_name", "feature").orderBy("threshold").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = edges.select("*", F.sum("rows").over(upto).alias("_rows"), F.sum("total").over(upto).alias("_total"))
    before, before_total = F.col("_rows") - F.col("rows"), F.col("_total") - F.col("total")
    return sums.where(F.abs("threshold") < float("inf")).select(
        "model_name", "feature", "threshold", F.when(before > 0, before_total / before).alias("mean_at"),
        F.when(F.col("_rows") > 0, F.col("_total") / F.col("_rows")).alias("mean_above"))
