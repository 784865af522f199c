"""Feature effects, facility models and paired AUCs against plain versions on small tables."""

from __future__ import annotations

import math
import os
import random

import pytest

from scorewise.operators import comparison, explanations, segments
from scorewise.operators.evaluation import roc_auc
from scorewise.plans import insights
from scorewise.tables import usable_scores

NODES = [("t", 0, 1, 2, "age", 50.0, [60.0, 40.0]), ("t", 1, 3, 4, "visits", 2.0, [40.0, 10.0]), ("t", 2, 5, 6, "age", 70.0, [20.0, 30.0]),
         ("t", 3, -1, -1, None, None, [35.0, 5.0]), ("t", 4, -1, -1, None, None, [5.0, 5.0]), ("t", 5, -1, -1, None, None, [0.0, 0.0]),
         ("t", 6, 7, 8, "visits", 1.0, [5.0, 25.0]), ("t", 7, -1, -1, None, None, [5.0, 5.0]), ("t", 8, -1, -1, None, None, [0.0, 20.0]),
         ("one leaf", 0, -1, -1, None, None, [1.0, 3.0])]
NODE_SCHEMA = "model_name string, node_id int, left_child int, right_child int, split_feature string, split_threshold double, class_counts array<double>"


def plain_score(tree, stay):
    node = tree[0]
    while node[2] != -1:
        node = tree[node[2] if stay[node[4]] <= node[5] else node[3]]
    total = sum(node[6])
    return node[6][1] / total if total else None


def test_feature_effects_match_scores_of_changed_rows(spark):
    rng = random.Random(5)
    stays = [{"age": rng.choice([20.0, 50.0, 60.0, 70.0, 90.0, None]), "visits": rng.choice([0, 1, 2, 3, None])} for _ in range(200)]
    frame = spark.createDataFrame([(s["age"], s["visits"]) for s in stays], "age double, visits int").repartition(3)
    got = {(r.feature, r.threshold): (r.mean_at, r.mean_above) for r in
           explanations.feature_effects(frame, spark.createDataFrame(NODES, NODE_SCHEMA), ["age", "visits"]).collect()}
    tree = {n[1]: n for n in NODES if n[0] == "t"}
    known = [s for s in stays if None not in s.values()]
    assert got.keys() == {(n[4], n[5]) for n in NODES if n[4]}
    for (feature, threshold), means in got.items():
        for mean, value in zip(means, (threshold, math.nextafter(threshold, math.inf))):
            scores = [x for s in known if (x := plain_score(tree, s | {feature: value})) is not None]
            assert mean == (pytest.approx(sum(scores) / len(scores)) if scores else None)
    empty = explanations.feature_effects(frame.limit(0), spark.createDataFrame(NODES, NODE_SCHEMA), ["age", "visits"]).collect()
    assert len(empty) == len(got) and {r.mean_at for r in empty} == {None}


def test_contributions_add_up_to_the_score(spark):
    frame = spark.createDataFrame([(1, 80.0, 3), (2, 60.0, 0), (3, 20.0, 3), (4, None, 1), (5, 20.0, None)], "encounter_id long, age double, visits int")
    rows = explanations.explain_scores(frame, spark.createDataFrame(NODES, NODE_SCHEMA), ["age", "visits"]).collect()
    got = {(r.encounter_id, r.feature): (round(r.contribution, 6), r.base_score, r.score) for r in rows}
    assert got == {(1, "age"): (round(25 / 30 - 0.4, 6), 0.4, 1.0), (1, "visits"): (round(1 - 25 / 30, 6), 0.4, 1.0),
                   (3, "age"): (-0.2, 0.4, 0.5), (3, "visits"): (0.3, 0.4, 0.5)}


def test_each_large_facility_has_its_own_model(spark, data_dir):
    got = insights.facility_models_job(spark, os.path.join(data_dir, "sf0.01")).cache()
    assert got.count() == got.select("encounter_id").distinct().count()
    assert got.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    auc = roc_auc(usable_scores(got.selectExpr("*", "1 AS one")), ["one"]).first()["auc"]
    assert auc > 0.6


def test_segments_learn_opposite_rules(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        segment, x = rng.choice(["a", None, "small"] if i < 60 else ["a", None]), rng.gauss(0, 1)
        rows.append((segment, x if i % 9 else None, int((x > 0) == (segment == "a"))))
    frame = spark.createDataFrame(rows, "segment string, x double, label int")
    models = segments.fit_segments(frame, "segment", ["x"])
    probes = spark.createDataFrame([("a", 2.0), (None, 2.0), ("small", 2.0), ("new", None)], "segment string, x double")
    got = {r.segment: r for r in segments.score_segments(probes, models, "segment", ["x"]).collect()}
    assert got["a"].score > 0.8 and got[None].score < 0.2
    assert [got[s].own_model for s in ("a", None, "small", "new")] == [True, True, False, False]
    assert got["new"].train_rows == len(rows) and got["a"].train_rows == sum(r[0] == "a" for r in rows)
    none = segments.score_segments(probes, segments.fit_segments(frame.limit(0), "segment", ["x"]), "segment", ["x"]).collect()
    assert {r.score for r in none} == {None}


def test_paired_auc_of_absent_labels_is_null(spark):
    rows = [(1, "a", 0.5, 1), (1, "b", 0.6, 1), (2, "a", 0.1, 0), (2, "b", 0.7, 1), (3, "b", 0.1, 0)]
    got = comparison.paired_auc(spark.createDataFrame(rows, "encounter_id long, model_name string, score double, label int")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 1, 0, None, None, None, None, None)]
