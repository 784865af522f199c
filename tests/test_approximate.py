"""Approximate monitoring queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import pytest

from pyspark.sql import functions as F

from scorewise.plans import scores
from scorewise.tables import read_table, usable_scores


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_auc_within_bound(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = {(r["model_name"], r["split"]): r for r in scores.roc_auc(spark, path).collect()}
    approx = {(r["model_name"], r["split"]): r for r in scores.approx_roc_auc(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for key, r in approx.items():
        assert (r["positives"], r["negatives"]) == (exact[key]["positives"], exact[key]["negatives"])
        if exact[key]["auc"] is None:
            assert r["auc"] is None
        else:
            assert abs(r["auc"] - exact[key]["auc"]) <= 0.005 and 0.0 <= r["auc"] <= 1.0


def test_approx_deciles_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    rows = usable_scores(read_table(spark, path, "model_scores")).select("model_name", "split", "score")
    values = {}
    for r in rows.collect():
        values.setdefault((r["model_name"], r["split"]), []).append(r["score"])
    for v in values.values():
        v.sort()
    cuts = scores.approx_score_deciles(spark, path).orderBy("model_name", "split", "quantile").collect()
    assert len(cuts) == 9 * len(values)
    for r in cuts:
        v = values[(r["model_name"], r["split"])]
        n, q, c = len(v), r["quantile"], r["cut_score"]
        assert c in set(v)
        assert bisect_left(v, c) <= (q + 0.001) * n and bisect_right(v, c) >= (q - 0.001) * n
    by_group = {}
    for r in cuts:
        by_group.setdefault((r["model_name"], r["split"]), []).append(r["cut_score"])
    assert all(c == sorted(c) for c in by_group.values())
