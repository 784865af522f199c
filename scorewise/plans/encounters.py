"""Jobs over the encounter extract, stored trees and consent withdrawals.

Jobs that remove rows write the kept rows to a fresh folder (never over their input) and
return them read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.text import strip_whitespace
from scorewise.operators import evaluation as ev
from scorewise.operators.cleaning import remove_by_keys, remove_where, split_valid, write_new_table
from scorewise.operators.folds import stratified_folds as assign_folds
from scorewise.operators.leaves import leaf_outcomes, leaf_profile
from scorewise.operators.ranking import join_on_keys
from scorewise.operators.trees import pruned_leaves, score_with_trees
from scorewise.session import work_dir
from scorewise.tables import ENCOUNTER_LABEL, distinct_stays, read_table, usable_scores

TREE_FEATURES = ["age", "length_of_stay", "prior_visits", "lab_glucose", "lab_creatinine"]
CORRELATION_COLUMNS = ["age", "length_of_stay", "prior_visits", "lab_glucose", "lab_creatinine",
                       "is_emergency", "charge_amount", "readmitted_30d"]
PRUNE_THRESHOLDS = [0.0, 50.0, 500.0, 5000.0]


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stratified_folds(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Four unshuffled stratified folds of the labelled stays, in encounter_id order."""
    stays = distinct_stays(read_table(spark, folder, "encounters").select("encounter_id", ENCOUNTER_LABEL))
    labelled = stays.filter(F.col(ENCOUNTER_LABEL).isin(0, 1)).select(
        "encounter_id", F.col(ENCOUNTER_LABEL).alias("label"))
    return assign_folds(labelled, "encounter_id", "label", k).select("encounter_id", "label", "fold")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric and boolean encounter columns."""
    return ev.correlation_matrix(read_table(spark, folder, "encounters"), CORRELATION_COLUMNS)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters without the stays of patients who withdrew consent, written to a new folder."""
    enc = read_table(spark, folder, "encounters")
    kept = remove_by_keys(enc, read_table(spark, folder, "withdrawals"), "patient_id")
    return write_new_table(kept, work_dir(spark, "encounters_kept"), [_path(folder, "encounters")])


def delete_rows_by_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters without rows charging more than 50,000.00; unknown charges stay."""
    enc = read_table(spark, folder, "encounters")
    kept = remove_where(enc, F.col("charge_amount") > F.lit(50000).cast("decimal(12,2)"))
    return write_new_table(kept, work_dir(spark, "encounters_kept"), [_path(folder, "encounters")])


def purge_withdrawn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows without the patients who withdrew consent, written to a new folder."""
    scores = read_table(spark, folder, "model_scores")
    kept = remove_by_keys(scores, read_table(spark, folder, "withdrawals"), "patient_id")
    return write_new_table(kept, work_dir(spark, "model_scores_kept"), [_path(folder, "model_scores")])


def scored_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid scored rows; the others are written with their reason to a quarantine table."""
    scores = read_table(spark, folder, "model_scores")
    valid, quarantine = split_valid(scores)
    quarantine.write.mode("errorifexists").parquet(work_dir(spark, "model_scores_quarantine"))
    return valid


def score_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay scored by every stored tree: leaf node and positive-class probability."""
    stays = distinct_stays(read_table(spark, folder, "encounters"))
    return score_with_trees(stays, read_table(spark, folder, "tree_nodes"), TREE_FEATURES)


def pruned_tree_scores(spark: SparkSession, folder: str, threshold: float = 500.0) -> DataFrame:
    """Every stay rescored with each stored tree pruned where its rarest class is under 500."""
    stays = distinct_stays(read_table(spark, folder, "encounters"))
    return score_with_trees(stays, read_table(spark, folder, "tree_nodes"), TREE_FEATURES,
                            prune_threshold=threshold)


def pruned_tree_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves left when each stored tree is pruned at rarest-class thresholds 0, 50, 500 and 5000."""
    return pruned_leaves(read_table(spark, folder, "tree_nodes"), PRUNE_THRESHOLDS)


def _test_scores_with_stays(spark: SparkSession, folder: str, stay_columns: list[str]) -> DataFrame:
    scores = usable_scores(read_table(spark, folder, "model_scores")
                           .select("score_id", "model_name", "split", "encounter_id", "score", "label"))
    test = scores.filter(F.col("split") == "test")
    stays = distinct_stays(read_table(spark, folder, "encounters").select("encounter_id", *stay_columns))
    return test.join(stays, ["encounter_id"])


def facility_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of each model per facility, facility codes cleaned of white space."""
    rows = _test_scores_with_stays(spark, folder, ["facility_code"]).withColumn(
        "facility", strip_whitespace(F.col("facility_code")))
    return ev.roc_auc(rows, ["model_name", "facility"]).select(
        "model_name", "facility", "positives", "negatives", "auc")


def monthly_auc_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out AUC of each model by admission month end."""
    rows = _test_scores_with_stays(spark, folder, ["admit_ts"]).withColumn(
        "month_end", F.last_day(F.to_date("admit_ts")))
    return ev.roc_auc(rows, ["model_name", "month_end"]).select(
        "model_name", "month_end", "positives", "negatives", "auc")


def return_risk_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """How well an order's line count predicts a return, as a decile table on held-out orders.

    Each order's leaf is its line count capped at 8 and its label is whether any line was
    returned; orders with ``id mod 5 <> 0`` train the leaf rates, the rest are scored and
    binned into ten rank bins.
    """
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_returnflag")
    orders = lines.groupBy(F.col("l_orderkey").alias("id")).agg(
        F.least(F.count(F.lit(1)), F.lit(8)).alias("leaf"),
        F.max(F.when(F.col("l_returnflag") == "R", 1).otherwise(0)).alias("label"))
    held_out = F.pmod(F.col("id"), F.lit(5)) == 0
    rates = orders.filter(~held_out).groupBy("leaf").agg(F.avg("label").alias("score"))
    scored = orders.filter(held_out).join(F.broadcast(rates), ["leaf"])   # at most 8 leaves
    table = ev.bin_table(scored.withColumn("_all", F.lit(1)), ["_all"], bins=10, tie_id="id")
    return table.drop("_all")


def leaf_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's training leaves against their held-out outcome rate per admission month.

    One row per (model, admission month end, training leaf) where the leaf has test rows that
    month: the leaf's training size, the month's test counts, its observed positive rate and
    ``train_vs_test`` (the leaf's score as a percentage of that rate; 0 when the rate is 0). A
    leaf whose ratio moves away from 100 over the months is drifting.
    """
    scores = usable_scores(read_table(spark, folder, "model_scores")
                           .select("model_name", "split", "encounter_id", "score", "label"))
    profile = leaf_profile(scores.filter(F.col("split") == "train"), ["model_name"])
    stays = distinct_stays(read_table(spark, folder, "encounters").select("encounter_id", "admit_ts"))
    test = scores.filter(F.col("split") == "test").join(stays, ["encounter_id"]).withColumn(
        "month_end", F.last_day(F.to_date("admit_ts")))
    monthly = leaf_outcomes(test, ["model_name", "month_end"]).withColumnRenamed("score", "train_probability_1")
    joined = monthly.join(profile.select("model_name", "train_probability_1", "total_train"),
                          ["model_name", "train_probability_1"])
    ratio = F.when(F.col("test_probability_1") == 0, F.lit(0.0)).otherwise(
        F.col("train_probability_1") / F.col("test_probability_1") * F.lit(100.0))
    return joined.select("model_name", "month_end", "train_probability_1", "total_train", "test_0", "test_1",
                         "total_test", "test_probability_1", ratio.alias("train_vs_test"))
