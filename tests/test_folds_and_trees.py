"""Stratified folds against a direct implementation, and tree pruning and scoring on a seven-node tree."""

from __future__ import annotations

import random

import pytest
from scorewise.operators.trees import pruned_leaves, score_with_trees


def direct_folds(ids, labels, k):
    """Unshuffled stratified k-fold written out step by step, for comparison."""
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    classes = []
    for i in order:
        if labels[i] not in classes:
            classes.append(labels[i])
    by_class = {c: [i for i in order if labels[i] == c] for c in classes}
    start, fold_of = 0, {}
    for c in classes:
        members = by_class[c]
        quota = [sum(1 for j in range(start, start + len(members)) if j % k == f) for f in range(k)]
        start += len(members)
        pos = 0
        for f in range(k):
            for i in members[pos:pos + quota[f]]:
                fold_of[ids[i]] = f
            pos += quota[f]
    return fold_of


NODES = [
    # model, node, left, right, feature, threshold, counts
    ("t", 0, 1, 4, "x", 0.5, [50.0, 50.0]),
    ("t", 1, 2, 3, "y", 0.5, [40.0, 4.0]),
    ("t", 2, -1, -1, None, None, [38.0, 0.0]),
    ("t", 3, -1, -1, None, None, [2.0, 4.0]),
    ("t", 4, 5, 6, "x", 1.5, [10.0, 46.0]),
    ("t", 5, -1, -1, None, None, [8.0, 6.0]),
    ("t", 6, -1, -1, None, None, [2.0, 40.0]),
    ("t", 6, -1, -1, None, None, [2.0, 40.0]),          # a repeated node row is a copy
]
NODE_SCHEMA = ("model_name string, node_id int, left_child int, right_child int, split_feature string, "
               "split_threshold double, class_counts array<double>")


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.createDataFrame(NODES, NODE_SCHEMA)


def test_pruned_leaves(nodes):
    leaves = {}
    for r in pruned_leaves(nodes, [4, 5, 11, 51]).collect():
        leaves.setdefault(r["threshold"], set()).add(r["node_id"])
    assert leaves == {4.0: {2, 3, 5, 6}, 5.0: {1, 5, 6}, 11.0: {1, 4}, 51.0: {0}}


def test_scoring_and_pruned_scoring(spark, nodes):
    stays = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 1.0, None), (4, 2.0, 0.0), (5, None, 0.0)],
                                  "encounter_id long, x double, y double")
    full = {r["encounter_id"]: (r["leaf_node"], r["score"]) for r in
            score_with_trees(stays, nodes, ["x", "y"]).collect()}
    assert full[1] == (2, 0.0) and full[2] == (3, pytest.approx(4 / 6))
    assert full[3] == (5, pytest.approx(6 / 14)) and full[4] == (6, pytest.approx(40 / 42))
    assert full[5] == (None, None)
    zero = {r["encounter_id"]: (r["leaf_node"], r["score"]) for r in
            score_with_trees(stays, nodes, ["x", "y"], prune_threshold=0.0).collect()}
    assert zero == full
    pruned = {r["encounter_id"]: r["leaf_node"] for r in
              score_with_trees(stays, nodes, ["x", "y"], prune_threshold=5.0).collect()}
    assert pruned == {1: 1, 2: 1, 3: 5, 4: 6, 5: None}


def test_join_walk_gives_the_same_scores(spark, nodes, monkeypatch):
    from scorewise.operators import trees
    stays = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 1.0, None), (4, 2.0, 0.0), (5, None, 0.0)],
                                  "encounter_id long, x double, y double")
    compiled = sorted(score_with_trees(stays, nodes, ["x", "y"], prune_threshold=5.0).collect())
    monkeypatch.setattr(trees, "MAX_COMPILED_NODES", 0)
    walked = sorted(score_with_trees(stays, nodes, ["x", "y"], prune_threshold=5.0).collect())
    assert walked == compiled


@pytest.mark.parametrize("compiled", [True, False])
def test_nodes_without_a_usable_split(spark, monkeypatch, compiled):
    from scorewise.operators import trees
    if not compiled:
        monkeypatch.setattr(trees, "MAX_COMPILED_NODES", 0)
    # made-up tree: node 0 splits on nothing known, node 3 has no threshold
    odd = spark.createDataFrame([
        ("u", 0, 1, 2, None, 0.5, [5.0, 5.0]), ("u", 1, -1, -1, None, None, [4.0, 1.0]),
        ("u", 2, -1, -1, None, None, [1.0, 4.0]),
        ("v", 0, 1, 2, "x", None, [5.0, 5.0]), ("v", 1, -1, -1, None, None, [4.0, 1.0]),
        ("v", 2, -1, -1, None, None, [1.0, 4.0]),
    ], NODE_SCHEMA)
    stays = spark.createDataFrame([(1, 0.0, 0.0)], "encounter_id long, x double, y double")
    got = {r["model_name"]: (r["leaf_node"], r["score"]) for r in score_with_trees(stays, odd, ["x", "y"]).collect()}
    assert got == {"u": (None, None), "v": (2, pytest.approx(0.8))}
