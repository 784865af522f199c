"""Evaluation operators on a ten-row scored table with worked results, plus edge cases and properties."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from scorewise.operators import evaluation as ev
from scorewise.tables import usable_scores

SCORES = [0.9, 0.8, 0.7, 0.6, 0.5, 0.5, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 1, 0, 1, 1, 0, 0, 1, 0, 0]
SCHEMA = "score_id long, g string, score double, label int"


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i + 1, "m", s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, SCHEMA)


def by_bin(df):
    return {r["bin"]: r for r in df.collect()}


def test_five_bins_keep_the_top_row(scored):
    table = by_bin(ev.bin_table(scored, ["g"], bins=5))
    assert [table[b]["observed_count"] for b in range(1, 6)] == [2, 1, 1, 1, 0]
    assert [round(table[b]["predicted_count"], 6) for b in range(1, 6)] == [1.7, 1.3, 1.0, 0.7, 0.3]
    gain = by_bin(ev.gain_table(ev.bin_table(scored, ["g"], bins=5, predicted_name="expected"), ["g"]))
    assert [round(gain[b]["gain"], 6) for b in range(1, 6)] == [0.34, 0.6, 0.8, 0.94, 1.0]
    lift = by_bin(ev.lift_table(ev.bin_table(scored, ["g"], bins=5, predicted_name="expected"), ["g"]))
    assert [round(lift[b]["cumulative_lift"], 6) for b in range(1, 6)] == [1.7, 1.5, 1.333333, 1.175, 1.0]
    observed = by_bin(ev.gain_table(ev.bin_table(scored, ["g"], bins=5, predicted_name="expected"), ["g"],
                                    basis="observed"))
    assert [round(observed[b]["gain"], 6) for b in range(1, 6)] == [0.4, 0.6, 0.8, 1.0, 1.0]


def test_five_bins_leaving_out_the_top_row(scored):
    table = by_bin(ev.bin_table(scored, ["g"], bins=5, drop_top_row=True))
    assert [round(table[b]["mean_score"], 6) for b in range(1, 6)] == [0.75, 0.55, 0.45, 0.25, 0.1]
    assert [table[b]["observed_count"] for b in range(1, 6)] == [1, 2, 0, 1, 0]
    assert [round(table[b]["predicted_pct"], 6) for b in range(1, 6)] == [75, 55, 45, 25, 5]
    assert [round(table[b]["observed_pct"], 6) for b in range(1, 6)] == [50, 100, 0, 50, 0]
    gain = by_bin(ev.gain_table(ev.bin_table(scored, ["g"], bins=5, drop_top_row=True, predicted_name="expected"),
                                ["g"]))
    assert [round(gain[b]["gain"], 6) for b in range(1, 6)] == [0.365854, 0.634146, 0.853659, 0.97561, 1.0]


def test_auc_roc_and_confusion(scored):
    auc = ev.roc_auc(scored, ["g"]).first()
    assert auc["auc"] == pytest.approx(0.78)
    assert (auc["positives"], auc["negatives"]) == (5, 5)
    points = sorted((r["fpr"], r["tpr"]) for r in ev.roc_curve(scored, ["g"]).collect())
    assert points == sorted([(0.0, 0.0), (0, 0.2), (0, 0.4), (0.2, 0.4), (0.2, 0.6), (0.4, 0.8), (0.6, 0.8),
                             (0.6, 1.0), (1.0, 1.0)])
    cm = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(scored, ["g"]).collect()}
    assert cm == {(0, 0): 4, (0, 1): 1, (1, 0): 2, (1, 1): 3}
    rates = {(r["actual"], r["predicted"]): r["rate"]
             for r in ev.confusion_rates(ev.confusion_matrix(scored, ["g"]), ["g"]).collect()}
    assert rates[(0, 0)] == pytest.approx(0.8) and rates[(1, 0)] == pytest.approx(0.4)


def test_edge_cases(spark):
    # fewer rows than bins, all scores equal, one class only, and unusable rows mixed in
    rows = [(1, "few", 0.3, 1), (2, "few", 0.2, 0),
            (3, "flat", 0.5, 1), (4, "flat", 0.5, 0), (5, "flat", 0.5, 1),
            (6, "one", 0.9, 1), (7, "one", 0.1, 1),
            (8, "few", None, 1), (9, "few", float("nan"), 0), (10, "few", 0.4, None), (11, "few", 0.4, 2)]
    df = usable_scores(spark.createDataFrame(rows, SCHEMA))
    auc = {r["g"]: r["auc"] for r in ev.roc_auc(df, ["g"]).collect()}
    assert auc == {"few": 1.0, "flat": 0.5, "one": None}
    deciles = ev.bin_table(df, ["g"], bins=10)
    counts = {(r["g"], r["bin"]): r["counts"] for r in deciles.collect()}
    assert len(counts) == 30 and sum(v for (g, _), v in counts.items() if g == "few") == 2
    assert counts[("few", 5)] == 1 and counts[("few", 10)] == 1
    empty = deciles.filter(F.col("counts") == 0).collect()
    assert all(r["mean_score"] is None and r["predicted_count"] == 0.0 for r in empty)
    nothing = ev.roc_auc(df.filter(F.lit(False)), ["g"])
    assert nothing.count() == 0


def brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 1.0]), st.integers(0, 1)),
                min_size=1, max_size=40))
def test_auc_equals_pair_count_and_ranks_do_not_depend_on_partitions(spark, pairs):
    df = spark.createDataFrame([(i, "m", s, y) for i, (s, y) in enumerate(pairs)], SCHEMA)
    auc = ev.roc_auc(df, ["g"]).first()["auc"]
    expected = brute_force_auc(pairs)
    assert (auc is None and expected is None) or math.isclose(auc, expected, abs_tol=1e-12)
    ranks = {r["score_id"]: r["rank"] for r in ev.rank_rows(df.repartition(3), ["g"]).collect()}
    order = sorted(range(len(pairs)), key=lambda i: (-pairs[i][0], i))
    assert ranks == {i: k + 1 for k, i in enumerate(order)}
    sizes = [r["counts"] for r in ev.bin_table(df, ["g"], bins=4).orderBy("bin").collect()]
    assert sum(sizes) == len(pairs) and max(sizes) - min(sizes) <= 1


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 1.0, 8.0, 3.0), (2.0, 3.0, 6.0, 3.0), (3.0, 2.0, 4.0, 3.0),
                                (4.0, None, 2.0, 3.0)], "x double, y double, z double, c double")
    r = {(x["column_x"], x["column_y"]): x["correlation"]
         for x in ev.correlation_matrix(df, ["x", "y", "z", "c"]).collect()}
    assert r[("x", "y")] == pytest.approx(0.5) and r[("x", "z")] == pytest.approx(-1.0)
    assert r[("y", "z")] == pytest.approx(-0.5) and r[("z", "y")] == pytest.approx(-0.5)
    assert r[("x", "x")] == 1.0 and r[("c", "x")] is None and r[("c", "c")] is None


@pytest.mark.parametrize("cell_rows", [0, 1_000_000])
@pytest.mark.parametrize("drop_top_row", [False, True])
def test_bins_over_score_cells_equal_plain_ranking(spark, monkeypatch, cell_rows, drop_top_row):
    monkeypatch.setattr(ev, "CELL_ROWS", cell_rows)
    rng = random.Random(4)
    kinds = {"tied": lambda: rng.choice([0.0, 0.25, 0.25, 1.0]), "close": lambda: 0.5 + rng.randrange(50) / 1e6,
             "spread": rng.random, None: lambda: rng.choice([-3.5, -1e-9, 0.1, 1.5, 40.0, float("inf")])}
    rows = [(i, g, make(), rng.randint(0, 1)) for g, make in kinds.items() for i in rng.sample(range(10_000), 150)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["g"], r["bin"]): (r["counts"], r["observed_count"], r["predicted_count"])
           for r in ev.bin_table(df, ["g"], bins=7, drop_top_row=drop_top_row).collect()}
    assert len(got) == 7 * len(kinds)
    for group in kinds:
        ordered = sorted((r for r in rows if r[1] == group), key=lambda r: (-r[2], r[0]))
        for bin_ in range(1, 8):
            inside = [r for k, r in enumerate(ordered, 0 if drop_top_row else 1) if -(-k * 7 // len(ordered)) == bin_]
            counts, observed, predicted = got[group, bin_]
            assert (counts, observed) == (len(inside), sum(r[3] for r in inside))
            assert predicted == pytest.approx(sum(r[2] for r in inside))
