"""Models and stages that the caller brings: comparison, tuning, calibration and patient history."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from scorewise.operators import any_model, calibration
from scorewise.operators.history import with_history
from scorewise.plans import own_models
from scorewise.tables import read_table


def plain_auc(pairs):
    """Share of (positive, negative) pairs ranked right; ties count one half."""
    positives = [s for s, label in pairs if label == 1]
    negatives = [s for s, label in pairs if label == 0]
    if positives and negatives:
        return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (len(positives) * len(negatives))


def made_up_rows(spark, size=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(size):
        x = rng.choice([None, 1.0, 2.0, 3.0, 4.0])
        rows.append((i, x, rng.random(), int(rng.random() < (x or 2) / 5), "test" if i % 4 == 0 else "train"))
    return spark.createDataFrame(rows, "id long, x double, noise double, label int, split string")


def test_risk_table_scores_nulls_and_unknown_values(spark):
    train = spark.createDataFrame([("a", 1), ("a", 0), (None, 1), (None, 1), ("b", 0)], "v string, label int")
    new = spark.createDataFrame([("a",), (None,), ("b",), ("new",), ("NULL",)], "v string")
    scored = any_model.score_with_models({"v": any_model.RiskTable("v").fit(train)}, new, ["v"])
    assert {r.v: r.score for r in scored.collect()} == pytest.approx({"a": 0.5, None: 1.0, "b": 0.0, "new": 0.6, "NULL": 0.6})


def pooled(points):
    """Plain pooling of adjacent violators: (score, value) of each distinct score."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        labels = [label for s, label in points if s == score]
        blocks.append([sum(labels), len(labels), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, size, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + size, blocks[-1][2] + scores]
    return [(s, total / size) for total, size, scores in blocks for s in scores]


def between(curve, x):
    if x <= curve[0][0]:
        return curve[0][1]
    for (a, u), (b, v) in zip(curve, curve[1:]):
        if x <= b:
            return u + (v - u) * (x - a) / (b - a)
    return curve[-1][1]


def test_calibration_equals_plain_pooling(spark, scratch_dir):
    rng = random.Random(8)
    learned = [(m, round(rng.random(), 2 if m == "a" else 6), 0) for m in "ab" for _ in range(500)] + [("one", 0.5, 1)]
    learned = [(m, s, int(rng.random() < s * s) if m != "one" else 1) for m, s, _ in learned]
    new = [(m, rng.random() * 1.4 - 0.2) for m in ("a", "b", "one", "unknown") for _ in range(100)]
    fitted = calibration.fit_calibrations(spark.createDataFrame(learned, "model_name string, score double, label int"))
    calibration.save_calibrations(spark, fitted, f"{scratch_dir}/saved")
    got = calibration.calibrate(spark.createDataFrame(new, "model_name string, score double"), calibration.load_calibrations(spark, f"{scratch_dir}/saved"))
    curves = {m: pooled([(s, label) for name, s, label in learned if name == m]) for m in ("a", "b", "one")}
    for row in got.collect():
        wanted = between(curves[row.model_name], row.score) if row.model_name in curves else None
        assert row.calibrated_score == (wanted if wanted is None else pytest.approx(wanted, abs=1e-9))


def test_history_equals_a_plain_search(spark):
    rng = random.Random(3)
    start = dt.datetime(2021, 1, 1)
    stays = []
    for i in range(500):
        admitted = start + dt.timedelta(days=rng.randrange(1500) / 2, microseconds=rng.choice([0, 0, 1]))
        left = rng.choice([None, admitted, admitted + dt.timedelta(days=rng.randrange(40) / 2)])
        stays.append((i, rng.choice([None, 1, 1, 1, 1, 2, 3, i]), None if i % 50 == 7 else admitted, left))
    got = with_history(spark.createDataFrame(stays, "encounter_id long, patient_id long, admit_ts timestamp_ntz, discharge_ts timestamp_ntz"))
    answers = {r.encounter_id: r for r in got.collect()}
    assert len(answers) == len(stays)
    for i, patient, admitted, _ in stays:
        own = [s for s in stays if patient is not None and admitted and s[1] == patient]
        assert answers[i].stays_last_year == sum(bool(s[2]) and dt.timedelta(0) < admitted - s[2] <= dt.timedelta(days=365) for s in own)
        exits = [s[3] for s in own if s[3] and s[3] < admitted]
        wanted = (admitted - max(exits)) / dt.timedelta(days=1) if exits else None
        assert answers[i].days_since_discharge == (wanted if wanted is None else pytest.approx(wanted))


def test_jobs_score_every_row_and_predict(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    history = own_models.history_risk_job(spark, folder)
    assert history.where("score IS NULL").count() == 0
    assert history.count() == read_table(spark, folder, "encounters").select("encounter_id").distinct().count()
    held_out = history.where("encounter_id % 5 = 0 AND label IN (0, 1)").select("score", "label").collect()
    assert plain_auc(held_out) > 0.6
    imitation = own_models.surrogate_model_job(spark, folder)
    row = imitation.agg(F.sum((F.col("score") - F.col("surrogate_score")) ** 2), F.var_pop("score"), F.count("surrogate_score"), F.count("*")).first()
    assert row[2] == row[3] and 1 - row[0] / row[3] / row[1] > 0.2
    backtest = own_models.walk_forward_backtest_job(spark, folder)
    assert plain_auc(backtest.where("label IN (0, 1)").select("score", "label").collect()) > 0.6
