"""Streaming jobs: landing survives a stop and restart; running counts equal the batch result."""

from __future__ import annotations

import decimal
import os
import time

from pyspark.sql import functions as F

from compare import assert_same_rows

from scorewise.operators import evaluation as ev
from scorewise.operators.leaves import leaf_outcomes
from scorewise.streaming import jobs as st

SCHEMA = "score_id long, model_name string, split string, score double, label int, amount decimal(12,2)"


def scored_rows(spark):
    rows = []
    for i in range(400):
        score = float("nan") if i % 97 == 0 else round((i * 37 % 100) / 100, 2)
        label = None if i % 89 == 0 else (i * 7 % 3 == 0) * 1
        rows.append((i, "m1" if i % 2 else "m2", "test" if i % 5 else "train", score, label,
                     decimal.Decimal(i) * decimal.Decimal("1.25")))
    rows += rows[:20]                                   # repeated rows arrive again
    return spark.createDataFrame(rows, SCHEMA)


def landing_folder(df, folder, files=6):
    df.repartition(files).write.parquet(folder)
    return folder


def test_landing_resumes_without_loss_or_repeats(spark, scratch_dir):
    source = scored_rows(spark)
    landing = landing_folder(source, os.path.join(scratch_dir, "in"))
    raw, checkpoint = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ck")
    first = st.start_append(st.landing_stream(spark, landing, source.schema, 1), raw, checkpoint,
                            processing_time="0 seconds")
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.1)
    first.stop()
    second = st.start_append(st.landing_stream(spark, landing, source.schema, 1), raw, checkpoint)
    second.awaitTermination(300)
    got = spark.read.parquet(raw)
    assert dict(got.dtypes)["amount"] == "double"
    expected = st.decimals_as_doubles(source)
    assert_same_rows(got.collect(), expected.collect(), context="landed rows")


def test_running_counts_equal_batch_results(spark, scratch_dir):
    source = scored_rows(spark)
    landing = landing_folder(source, os.path.join(scratch_dir, "in"))
    stream = st.read_folder_stream(spark, landing, source.schema, 2)
    st.start_leaf_outcome_counts(stream, os.path.join(scratch_dir, "leaf"), os.path.join(scratch_dir, "ck1")) \
        .awaitTermination(300)
    st.start_confusion_counts(st.read_folder_stream(spark, landing, source.schema, 2),
                              os.path.join(scratch_dir, "cm"), os.path.join(scratch_dir, "ck2")).awaitTermination(300)
    usable = source.filter(F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isin(0, 1))
    test = usable.filter(F.col("split") == "test")
    leaves = st.current_leaf_outcomes(spark, os.path.join(scratch_dir, "leaf"))
    assert sorted(leaves.collect()) == sorted(leaf_outcomes(test, ["model_name"]).collect())
    cm = st.current_confusion(spark, os.path.join(scratch_dir, "cm"))
    assert sorted(cm.collect()) == sorted(ev.confusion_matrix(test, ["model_name"]).collect())
