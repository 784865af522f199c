"""Leaf stability: compare a model's training leaves with the outcomes of a later labelled batch.

A "leaf" is a distinct score: every row a tree puts in one leaf receives that leaf's
probability, so grouping scored rows by exact score value recovers the leaves. Shares of the
population are computed against a per-model total joined back from a small aggregate, never
with a window over all of a model's leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.operators.ranking import broadcast_if_small, checkpoint_reliably, join_on_keys


def _class_counts(rows: DataFrame, by: Sequence[str], score: str, label: str, prefix: str) -> DataFrame:
    counts = rows.groupBy(*by, score).agg(
        F.count(F.when(F.col(label) == 0, True)).alias(f"{prefix}_0"),
        F.count(F.when(F.col(label) == 1, True)).alias(f"{prefix}_1"),
    )
    return counts.withColumn(f"total_{prefix}", F.col(f"{prefix}_0") + F.col(f"{prefix}_1"))


def _with_share(counts: DataFrame, by: Sequence[str], total: str, share: str) -> DataFrame:
    """Add ``share = total / the group's sum of total`` via a small per-group aggregate."""
    if not by:
        raise ValueError("leaf tables are computed per model: pass at least one grouping column")
    sums = counts.groupBy(*by).agg(F.sum(total).alias("__sum"))
    out = join_on_keys(counts, broadcast_if_small(sums), by)
    return out.withColumn(share, F.try_divide(F.col(total).cast("double"), F.col("__sum").cast("double"))).drop("__sum")


def leaf_profile(train_rows: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                 label: str = "label") -> DataFrame:
    """Training counts per leaf and class with each leaf's share of the training rows.

    Columns: ``by``, ``train_probability_1`` (the leaf's score), ``train_0``, ``train_1``,
    ``total_train``, ``train_proportions``.
    """
    by = list(by)
    counts = _class_counts(train_rows, by, score, label, "train")
    counts = _with_share(counts, by, "total_train", "train_proportions")
    return counts.select(*by, F.col(score).alias("train_probability_1"), "train_0", "train_1", "total_train",
                         "train_proportions")


def leaf_outcomes(test_rows: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                  label: str = "label") -> DataFrame:
    """Outcome counts per leaf of a labelled batch, its positive rate and its share of the batch."""
    by = list(by)
    counts = _class_counts(test_rows, by, score, label, "test")
    counts = _with_share(counts, by, "total_test", "test_proportions")
    return counts.select(
        *by, F.col(score).alias("score"), "test_0", "test_1", "total_test",
        F.try_divide(F.col("test_1").cast("double"), F.col("total_test").cast("double")).alias("test_probability_1"),
        "test_proportions")


def leaf_comparison(profile: DataFrame, outcomes: DataFrame, by: Sequence[str] = ("model_name",)) -> DataFrame:
    """Left-join a training profile to batch outcomes on exact score; one row per training leaf.

    ``train_vs_test`` is 0 when the batch's positive rate is 0, else the training probability as
    a percentage of it. Leaves seen only in the batch are dropped but still counted in
    ``test_proportions``, which is taken before the join.
    """
    by = list(by)
    right = outcomes.withColumnRenamed("score", "train_probability_1")
    joined = join_on_keys(profile, right, by + ["train_probability_1"], "left")
    ratio = F.when(F.col("test_probability_1") == 0, F.lit(0.0)).otherwise(
        F.col("train_probability_1") / F.col("test_probability_1") * F.lit(100.0))
    return joined.select(
        *by, "train_probability_1", "train_0", "train_1", "total_train", "train_proportions",
        "test_0", "test_1", "total_test", "test_probability_1", "test_proportions",
        ratio.alias("train_vs_test"))


def leaf_split_comparison(rows: DataFrame, by: Sequence[str] = ("model_name",), score: str = "score",
                          label: str = "label", split: str = "split") -> DataFrame:
    """:func:`leaf_comparison` of the ``train`` and ``test`` rows of one table, in one read and without a join.

    Both splits are counted per score together; the small table of leaves is stored before shares
    of the population are taken from it.
    """
    by = list(by)
    counts = checkpoint_reliably(rows.filter(F.col(split).isin("train", "test")).groupBy(*by, score).agg(*[
        F.count(F.when((F.col(split) == part) & (F.col(label) == value), True)).alias(f"{part}_{value}")
        for part in ("train", "test") for value in (0, 1)]))
    totals = counts.withColumns({f"total_{part}": F.col(f"{part}_0") + F.col(f"{part}_1") for part in ("train", "test")})
    shared = _with_share(_with_share(totals, by, "total_train", "train_proportions"), by, "total_test", "test_proportions")
    tested = F.col("total_test") > 0
    rate = F.try_divide(F.col("test_1").cast("double"), F.col("total_test").cast("double"))
    return shared.filter("total_train > 0").select(
        *by, F.col(score).alias("train_probability_1"), "train_0", "train_1", "total_train", "train_proportions",
        *[F.when(tested, F.col(name)).alias(name) for name in ("test_0", "test_1", "total_test")],
        rate.alias("test_probability_1"), F.when(tested, F.col("test_proportions")).alias("test_proportions"),
        F.when(rate == 0, F.lit(0.0)).otherwise(F.col(score) / rate * F.lit(100.0)).alias("train_vs_test"))


PROFILE_COLUMNS = ["train_probability_1", "train_0", "train_1", "total_train", "train_proportions"]


def save_leaf_baseline(profile: DataFrame, root: str, target: str, by: str = "model_name") -> str:
    """Store a training leaf profile under ``root/target=<target>/<by>=<value>/``.

    Saving again with the same target replaces only the models present in ``profile``
    (dynamic partition overwrite), so a later save with the same name replaces the earlier one.
    """
    path = f"{root.rstrip('/')}/target={target}"
    (profile.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))
    return path


def load_leaf_baseline(spark, root: str, target: str, by: str = "model_name") -> DataFrame:
    """Read a stored training leaf profile back, with the model column restored."""
    schema = (f"{by} string, train_probability_1 double, train_0 bigint, train_1 bigint, "
              "total_train bigint, train_proportions double")
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/target={target}")
    return df.select(by, *PROFILE_COLUMNS)
