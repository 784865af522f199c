"""Results follow the data: new files are counted, unfinished streams say so, published text comes back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scorewise.functions import numbers
from scorewise.operators import evaluation as ev
from scorewise.operators.leaves import leaf_comparison, leaf_outcomes, leaf_profile, leaf_split_comparison
from scorewise.plans import scores
from scorewise.streaming import jobs as st

SCORED = "score_id long, model_name string, split string, score double, label int"


def scored(spark, first, last):
    return spark.createDataFrame([(i, "m", "test" if i % 2 else "train", (i % 10) / 10, i % 3 % 2) for i in range(first, last)], SCORED)


def test_rows_added_in_one_session_are_counted(spark, scratch_dir):
    table = os.path.join(scratch_dir, "model_scores.parquet")
    for rows, (first, last) in ((50, (0, 100)), (75, (100, 150))):
        scored(spark, first, last).write.mode("append").parquet(table)
        assert scores.confusion_matrix(spark, scratch_dir).agg(F.sum("n")).first()[0] == rows
        test = scores.approx_roc_auc(spark, scratch_dir).where("split = 'test'").first()
        assert test["positives"] + test["negatives"] == rows


def test_a_stream_beyond_its_time_raises(spark, scratch_dir):
    source = scored(spark, 0, 200)
    source.repartition(8).write.parquet(os.path.join(scratch_dir, "in"))
    stream = st.read_folder_stream(spark, os.path.join(scratch_dir, "in"), source.schema, 1)
    counts = os.path.join(scratch_dir, "counts")
    assert st.current_confusion(spark, counts).count() == 0
    query = st.start_confusion_counts(stream, counts, os.path.join(scratch_dir, "ck"))
    with pytest.raises(TimeoutError):
        st.finish(query, 0.01)
    again = st.start_confusion_counts(stream, counts, os.path.join(scratch_dir, "ck"))
    st.finish(again, 300)
    assert st.current_confusion(spark, counts).agg(F.sum("n")).first()[0] == 100


def test_both_splits_of_leaves_at_once(spark):
    rows = scored(spark, 0, 300).where("not (split = 'test' and score = 0.3)")
    apart = leaf_comparison(leaf_profile(rows.where("split = 'train'")), leaf_outcomes(rows.where("split = 'test'")))
    together = leaf_split_comparison(rows)
    assert together.columns == apart.columns
    assert sorted(map(str, together.collect())) == sorted(map(str, apart.collect()))


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(1.7, float(i), 1.7 if i else None) for i in range(50)], "a double, b double, c double")
    found = {(r[0], r[1]): r[2] for r in ev.correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert found == {(x, y): 1.0 if (x, y) == ("b", "b") else None for x in "abc" for y in "abc"}


def test_rare_event_scores_keep_their_digits(spark):
    rows = spark.createDataFrame([(i, "m", "test", 4.123456789e-14, 0) for i in range(20)], SCORED)
    means = {r["mean_score"] for r in ev.bin_table(rows, ["model_name"], bins=2).collect()}
    assert means == {4.123456789e-14}


def test_extreme_numbers_have_exact_digits(spark):
    values = [1e23, -1e40, 1.7976931348623157e308, 2.0 ** 63, -(2.0 ** 64) - 4096, 8.41e21, 2.0 ** 126, 123456789.5, 9.9e37]
    rows = spark.createDataFrame([(v, p) for v in values for p in (0, -3)], "x double, p int").select(
        "x", "p", numbers.separated(F.col("x"), F.col("p")), numbers.truncated_text(F.col("x")), numbers.one_decimal(F.col("x")))
    for x, places, grouped, digits, short in rows.collect():
        assert grouped == f"{round(int(x) if abs(x) >= 2 ** 53 else x, places):,.0f}".replace(",", " ") if abs(x) < 2 ** 53 \
            else grouped == f"{round(int(x), places):,}".replace(",", " ")
        assert digits == str(int(x))
        if abs(x) >= 1e16:
            assert short == repr(x)
