"""Leaf profile, outcomes, comparison and stored baselines on a small worked example."""

from __future__ import annotations

import pytest

from scorewise.operators.leaves import leaf_comparison, leaf_outcomes, leaf_profile, load_leaf_baseline, \
    save_leaf_baseline

SCHEMA = "model_name string, score double, label int"


def rows(counts):
    out = []
    for score, (zeros, ones) in counts.items():
        out += [("m", score, 0)] * zeros + [("m", score, 1)] * ones
    return out


@pytest.fixture(scope="module")
def tables(spark):
    train = spark.createDataFrame(rows({0.25: (3, 1), 0.5: (1, 1), 0.75: (1, 3)}), SCHEMA)
    test = spark.createDataFrame(rows({0.25: (2, 0), 0.75: (1, 1), 0.9: (0, 1)}), SCHEMA)
    return train, test


def test_comparison(tables):
    train, test = tables
    out = {r["train_probability_1"]: r for r in leaf_comparison(leaf_profile(train), leaf_outcomes(test)).collect()}
    assert sorted(out) == [0.25, 0.5, 0.75]
    assert [out[s]["total_train"] for s in (0.25, 0.5, 0.75)] == [4, 2, 4]
    assert [out[s]["train_proportions"] for s in (0.25, 0.5, 0.75)] == pytest.approx([0.4, 0.2, 0.4])
    assert out[0.25]["test_probability_1"] == 0 and out[0.25]["train_vs_test"] == 0
    assert out[0.75]["train_vs_test"] == pytest.approx(150.0)
    assert out[0.75]["test_proportions"] == pytest.approx(0.4)
    assert out[0.5]["total_test"] is None and out[0.5]["train_vs_test"] is None


def test_missing_class_counts_zero(spark):
    only_ones = spark.createDataFrame([("m", 0.7, 1), ("m", 0.7, 1)], SCHEMA)
    r = leaf_profile(only_ones).first()
    assert (r["train_0"], r["train_1"], r["total_train"]) == (0, 2, 2)


def test_baseline_round_trip_replaces_earlier_save(spark, tables, scratch_dir):
    train, _ = tables
    profile = leaf_profile(train)
    save_leaf_baseline(profile, scratch_dir, "label")
    save_leaf_baseline(profile, scratch_dir, "label")
    back = load_leaf_baseline(spark, scratch_dir, "label")
    assert sorted(back.collect()) == sorted(profile.collect())
