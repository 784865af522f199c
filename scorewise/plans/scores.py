"""Evaluation jobs over the scored table ``model_scores``.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder`` and returns a
DataFrame. Unusable rows (NULL or NaN score, label other than 0/1) are removed first; repeated
scorings of a stay are kept, since each is a real scoring event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.operators import evaluation as ev
from scorewise.operators.leaves import leaf_outcomes, leaf_profile, leaf_split_comparison
from scorewise.operators.ranking import broadcast_if_small, checkpoint_reliably, join_on_keys
from scorewise.tables import SCORE_GROUP, read_table, usable_scores

THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _usable(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    scores = read_table(spark, folder, "model_scores")
    cols = columns or ["score_id", "model_name", "split", "score", "label"]
    return usable_scores(scores.select(*cols))


def score_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank 1..N of each usable row within (model, split), score descending, ties by score_id."""
    ranked = ev.rank_rows(_usable(spark, folder), SCORE_GROUP)
    return ranked.select("score_id", "model_name", "split", "score", "label", F.col("rank").cast("long"))


def score_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width rank bins per (model, split); bin 1 holds the highest scores."""
    binned = ev.score_bins(_usable(spark, folder), SCORE_GROUP, bins=10)
    return binned.select("score_id", "model_name", "split", "bin")


def score_bins_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rank bins where each group's single top-scored row gets no bin (NULL)."""
    binned = ev.score_bins(_usable(spark, folder), SCORE_GROUP, bins=10, drop_top_row=True)
    return binned.select("score_id", "model_name", "split", "bin")


def decile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed events per score decile for each model and split."""
    return ev.bin_table(_usable(spark, folder), SCORE_GROUP, bins=10)


def decile_table_reference_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The decile table with the top-scored row of each group left out of every bin."""
    return ev.bin_table(_usable(spark, folder), SCORE_GROUP, bins=10, drop_top_row=True)


def percentile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against observed events in 100 rank bins per model and split."""
    return ev.bin_table(_usable(spark, folder), SCORE_GROUP, bins=100, predicted_name="expected")


def cumulative_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Running share of expected (predicted) events over 100 rank bins."""
    return ev.gain_table(percentile_table(spark, folder), SCORE_GROUP, basis="expected")


def cumulative_gain_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Running share of observed events over 100 rank bins: the textbook gain curve."""
    return ev.gain_table(percentile_table(spark, folder), SCORE_GROUP, basis="observed")


def cumulative_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative lift of expected events per rank bin against the random baseline of 1."""
    return ev.lift_table(percentile_table(spark, folder), SCORE_GROUP, basis="expected")


def lift_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full lift table per model and split: 100 rank bins with counts, gain and cumulative lift."""
    return ev.lift_report(percentile_table(spark, folder), SCORE_GROUP)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per (model, split)."""
    return ev.roc_curve(_usable(spark, folder), SCORE_GROUP)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC per (model, split) with positive and negative counts."""
    return ev.roc_auc(_usable(spark, folder), SCORE_GROUP)


def _auc_by_split(spark: SparkSession, folder: str, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    usable = _usable(spark, folder).filter(F.col("split").isin(*splits))
    return ev.roc_auc(usable, SCORE_GROUP)


def _side_by_side(per_split: DataFrame, value: str, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Pivot a per-(model, split) value into one column per split, keeping every model."""
    return per_split.groupBy("model_name").agg(
        *[F.max(F.when(F.col("split") == s, F.col(value))).alias(f"{value}_{s}") for s in splits])


def train_test_gini(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and Gini (2 AUC - 1) of each model on train and test side by side."""
    wide = _side_by_side(_auc_by_split(spark, folder), "auc")
    models = read_table(spark, folder, "model_scores").select("model_name").distinct()
    wide = join_on_keys(models, wide, ["model_name"], "left")
    return wide.select("model_name", "auc_train", "auc_test",
                       (F.lit(2.0) * F.col("auc_train") - 1).alias("gini_train"),
                       (F.lit(2.0) * F.col("auc_test") - 1).alias("gini_test"))


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by held-out AUC, with test Gini and the train-test AUC gap."""
    gini = train_test_gini(spark, folder)
    # one row per model: this ordering window spans only the list of models
    place = F.row_number().over(Window.orderBy(F.col("auc_test").desc_nulls_last(), F.col("model_name").asc()))
    return gini.select("model_name", "auc_train", "auc_test", "gini_test",
                       (F.col("auc_train") - F.col("auc_test")).alias("auc_gap"),
                       place.cast("int").alias("place"))


def model_results_union(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's train and test AUC and ROC point counts stacked into one row per model."""
    usable = _usable(spark, folder).filter(F.col("split").isin("train", "test"))
    summary = ev.roc_summary(usable, SCORE_GROUP)
    wide = summary.groupBy("model_name").agg(
        *[F.max(F.when(F.col("split") == s, F.col("auc"))).alias(f"auc_{s}") for s in ("train", "test")],
        *[F.max(F.when(F.col("split") == s, F.col("roc_points"))).alias(f"roc_points_{s}") for s in ("train", "test")],
    )
    models = read_table(spark, folder, "model_scores").select("model_name").distinct()
    wide = join_on_keys(models, wide, ["model_name"], "left")
    return wide.select("model_name", "auc_train", "auc_test",
                       F.coalesce("roc_points_train", F.lit(0)).cast("long").alias("roc_points_train"),
                       F.coalesce("roc_points_test", F.lit(0)).cast("long").alias("roc_points_test"))


def evaluate_classifier(spark: SparkSession, folder: str, model_name: str = "gbt_v3") -> DataFrame:
    """Train and test ROC points of one stored-score model, each carrying its split's AUC."""
    usable = _usable(spark, folder).filter((F.col("model_name") == model_name) & F.col("split").isin("train", "test"))
    table = ev.roc_table(usable, ["split"])
    auc = ev.auc_from_roc_table(table, ["split"]).select("split", "auc")
    points = ev.roc_points(table, ["split"])
    return join_on_keys(points, auc, ["split"], "left").select("split", "threshold", "fpr", "tpr", "auc")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted class (score > 0.5) per model on the test split."""
    test = _usable(spark, folder).filter(F.col("split") == "test")
    return ev.confusion_matrix(test, ["model_name"], 0.5)


def confusion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The test confusion matrix normalised per actual class."""
    return ev.confusion_rates(confusion_matrix(spark, folder), ["model_name"])


def confusion_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per model on the test split at cut-offs 0.1 .. 0.9."""
    test = _usable(spark, folder).filter(F.col("split") == "test")
    return ev.confusion_by_threshold(test, ["model_name"], THRESHOLDS)


def cv_fold_auc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of each cross-validation fold's held-out scores, with the model's mean and population std."""
    usable = _usable(spark, folder, ["score_id", "model_name", "split", "cv_fold", "score", "label"])
    folds = usable.filter((F.col("split") == "train") & F.col("cv_fold").isNotNull())
    auc = ev.roc_auc(folds, ["model_name", "cv_fold"])
    stats = auc.groupBy("model_name").agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    return join_on_keys(auc, stats, ["model_name"], "left").select(
        "model_name", F.col("cv_fold").cast("int"), "auc", "mean_auc", "std_auc")


def approx_score_deciles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate decile cut points per (model, split), rank error at most 1/accuracy of N."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    usable = _usable(spark, folder)
    cuts = usable.groupBy(*SCORE_GROUP).agg(
        F.percentile_approx("score", qs, accuracy).alias("cuts"))
    return cuts.select(*SCORE_GROUP, F.posexplode("cuts").alias("i", "cut_score")).select(
        *SCORE_GROUP, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"), "cut_score")


def approx_roc_auc(spark: SparkSession, folder: str, cells: int = 10000, max_error: float = 0.005) -> DataFrame:
    """AUC per (model, split) from a bounded score histogram, within ``max_error`` of the exact AUC.

    Scores are put on a grid of ``cells`` equal cells between the group's lowest and highest
    score, so the histogram has at most ``cells + 1`` rows per group whatever the table size,
    and its running sums fit one small task per group. Pairs of a positive and a negative that
    share a cell count one half; the resulting error is at most
    ``sum(pos_cell * neg_cell) / (2 P Q)``, which is computed too. Groups whose bound exceeds
    ``max_error`` fall back to the exact, distributed computation.
    """
    usable = _usable(spark, folder)
    ranges = usable.groupBy(*SCORE_GROUP).agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    gridded = join_on_keys(usable, broadcast_if_small(ranges), SCORE_GROUP)
    width = F.col("hi") - F.col("lo")
    cell = F.when(width > 0, F.floor((F.col("score") - F.col("lo")) / width * F.lit(cells))).otherwise(F.lit(0))
    hist = gridded.groupBy(*SCORE_GROUP, cell.alias("cell")).agg(
        F.count(F.when(F.col("label") == 1, True)).alias("pos"),
        F.count(F.when(F.col("label") == 0, True)).alias("neg"),
        (F.min("score") < F.max("score")).alias("mixed"))
    above = Window.partitionBy(*SCORE_GROUP).orderBy(F.col("cell").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    per_group = hist.groupBy(*SCORE_GROUP).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") * F.lit(0.5))).alias("_u"),
        F.sum(F.when(F.col("mixed"), F.col("pos").cast("double") * F.col("neg"))).alias("_mixed"))
    pq = F.col("positives").cast("double") * F.col("negatives").cast("double")
    approx = per_group.select(
        *SCORE_GROUP, "positives", "negatives",
        F.when(pq > 0, F.col("_u") / pq).alias("auc"),
        F.when(pq > 0, F.coalesce(F.col("_mixed"), F.lit(0.0)) / (F.lit(2.0) * pq)).alias("error_bound"))
    approx = checkpoint_reliably(approx)                                 # one row per group
    loose = approx.filter(F.col("error_bound") > max_error).select(*SCORE_GROUP)
    if loose.limit(1).count() == 0:
        return approx.select(*SCORE_GROUP, "positives", "negatives", "auc")
    loose = broadcast_if_small(loose)
    exact = ev.roc_auc(join_on_keys(usable, loose, SCORE_GROUP), SCORE_GROUP)
    kept = approx.join(loose, SCORE_GROUP, "left_anti").select(*SCORE_GROUP, "positives", "negatives", "auc")
    return kept.unionByName(exact.select(*SCORE_GROUP, "positives", "negatives", "auc"))


def leaf_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per leaf (distinct score) and class, with each leaf's share, per model."""
    train = _usable(spark, folder).filter(F.col("split") == "train")
    return leaf_profile(train, ["model_name"])


def leaf_outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per leaf and class with the observed positive rate and share, per model."""
    test = _usable(spark, folder).filter(F.col("split") == "test")
    return leaf_outcomes(test, ["model_name"])


def leaf_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's training leaves against the observed test rate per leaf."""
    return leaf_split_comparison(_usable(spark, folder), ["model_name"])
