"""Jobs that keep deployed models in view: current scores, monthly drift, ward rates, out-of-fold scores."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import modeling as ml
from scorewise.operators.cleaning import remove_by_keys
from scorewise.operators.folds import stratified_folds
from scorewise.operators.ranking import checkpoint_reliably, join_on_keys, running_totals
from scorewise.plans.jobs import EXTRACT_FOLDER_SUFFIX
from scorewise.plans.modeling import fitting_layout
from scorewise.session import work_dir
from scorewise.tables import read_table

log = logging.getLogger(__name__)

WARD_LINE = r"^([0-9]{1,9}),([0-9]{4}-(?:0[1-9]|1[0-2])),([0-9]{1,9}),([0-9]{1,9})\z"


def _real_score() -> F.Column:
    return F.col("score").isNotNull() & ~F.isnan("score")


def publish_current_scores(scores: DataFrame, withdrawals: DataFrame, destination: str) -> DataFrame:
    """Write the latest real score of every stay and model to ``destination``, replacing the earlier table.

    Patients who withdrew are left out. A later scoring without a score does not replace an
    earlier one; ``scorings`` counts all scorings of the stay by the model.
    """
    kept = remove_by_keys(scores, withdrawals, "patient_id")
    latest = F.max(F.when(_real_score(), F.struct("scored_ts", "score_id", "patient_id", "score")))
    current = kept.groupBy("encounter_id", "model_name").agg(latest.alias("_last"), F.count(F.lit(1)).alias("scorings"))
    (current.where("_last is not null")
     .select("encounter_id", "model_name", "_last.score_id", "_last.patient_id", "_last.score", "_last.scored_ts", "scorings")
     .write.mode("overwrite").parquet(destination))
    return scores.sparkSession.read.parquet(destination)


def current_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current score per stay and model, published for look-ups."""
    return publish_current_scores(read_table(spark, folder, "model_scores"), read_table(spark, folder, "withdrawals"),
                                  work_dir(spark, "current_scores"))


def ward_lines(files: DataFrame) -> DataFrame:
    """Every line after the header of CSV files: ``folder_path, file_url, line``; empty lines are skipped."""
    lines = files.select("folder_path", "file_url", F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("at", "line"))
    return lines.where("at > 0").select("folder_path", "file_url", F.regexp_replace("line", r"\r\z", "").alias("line")).where("line <> ''")


def ward_readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rates per folder, ward and month; lines that cannot be read are set aside with their file."""
    files = read_table(spark, folder, "library_files").where(
        ~F.col("is_folder") & F.col("folder_path").endswith(EXTRACT_FOLDER_SUFFIX))
    lines = ward_lines(files)
    good = F.col("line").rlike(WARD_LINE)
    quarantine = work_dir(spark, "ward_lines_quarantine")
    lines.where(~good).select("file_url", "line").write.parquet(quarantine)
    log.info("lines that cannot be read are in %s", quarantine)
    parts = [F.regexp_extract("line", WARD_LINE, i) for i in range(1, 5)]
    rows = lines.where(good).select("folder_path", "file_url", parts[0].cast("long").alias("ward"), parts[1].alias("month"),
                                    parts[2].cast("long").alias("discharges"), parts[3].cast("long").alias("readmissions"))
    rates = rows.groupBy("folder_path", "ward", "month").agg(
        F.countDistinct("file_url").alias("files"), F.sum("discharges").alias("discharges"),
        F.sum("readmissions").alias("readmissions"))
    return rates.withColumn("readmission_rate", F.try_divide(F.col("readmissions").cast("double"), F.col("discharges").cast("double")))


def score_drift(baseline: DataFrame, current: DataFrame, by: str, period: str) -> DataFrame:
    """Largest gap between the score distributions of a period and of the baseline: ``by, period, drift``.

    Between two scores of a period its distribution is flat, so the gap is largest at one of them or
    just below it. Both distributions are running sums over distinct scores, spread over many tasks.
    """
    now = checkpoint_reliably(current.groupBy(by, period, "score").agg(F.count(F.lit(1)).alias("n")))
    before = baseline.groupBy(by, "score").agg(F.count(F.lit(1)).alias("b")).unionByName(
        now.select(by, "score", F.lit(0).cast("long").alias("b")))
    before = checkpoint_reliably(before.groupBy(by, "score").agg(F.sum("b").alias("b")))
    before = running_totals(before, [by], "score", ["b"], descending=False)
    now = running_totals(now, [by, period], "score", ["n"], descending=False)
    both = join_on_keys(now, before, [by, "score"])
    share_now = [F.col("cum_n") / F.col("total_n"), (F.col("cum_n") - F.col("n")) / F.col("total_n")]
    share_before = [F.try_divide(F.col("cum_b"), F.col("total_b")), F.try_divide(F.col("cum_b") - F.col("b"), F.col("total_b"))]
    gap = F.greatest(*[F.abs(a - b) for a, b in zip(share_now, share_before)])
    return both.groupBy(by, period).agg(F.max(gap).alias("drift"))


def model_monitoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, mean score, observed rate and drift of each model's validation scores per month of admission."""
    scores = read_table(spark, folder, "model_scores").where(_real_score()).select("model_name", "split", "encounter_id", "score", "label")
    stays = read_table(spark, folder, "encounters").groupBy("encounter_id").agg(F.last_day(F.min("admit_ts")).alias("month_end"))
    new = checkpoint_reliably(scores.where("split = 'validation'").join(stays, "encounter_id"))
    labelled = F.col("label").isin(0, 1)
    summary = new.groupBy("model_name", "month_end").agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(labelled, 1)).alias("labelled"), F.avg("score").alias("mean_score"),
        F.avg(F.when(labelled, F.col("label").cast("double"))).alias("observed_rate"))
    drift = score_drift(scores.where("split = 'train'"), new, "model_name", "month_end")
    return join_on_keys(summary, drift, ["model_name", "month_end"], "left")


def out_of_fold_scores(stays: DataFrame, seeds: tuple[int, ...] = (1, 2, 3), k: int = 4, family: str = "logistic") -> DataFrame:
    """Scores of labelled stays from models fitted without their fold, once per seed."""
    rows = checkpoint_reliably(stays)
    for seed in seeds:
        rows = stratified_folds(rows, "encounter_id", "label", k, seed).withColumnRenamed("fold", f"_fold{seed}")
    rows = checkpoint_reliably(fitting_layout(checkpoint_reliably(rows)))     # one table with the folds of all seeds

    def score(seed: int, fold: int) -> DataFrame:
        own = F.col(f"_fold{seed}")
        model = ml.family_pipeline(family, {}, weighted=True).fit(ml.with_balanced_weights(rows.where(own != fold)))
        return ml.score_rows(model, rows.where(own == fold).withColumn("fold", own), ["encounter_id", "label", "fold"]).withColumn("seed", F.lit(seed))

    scored = ml.in_parallel([lambda s=seed, f=fold: score(s, f) for seed in seeds for fold in range(k)], ml.fit_threads(rows.count()))
    return reduce(DataFrame.unionByName, scored).select("seed", "encounter_id", "label", "fold", "score")


def out_of_fold_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Honest scores of all labelled stays under three shuffled fold assignments."""
    return out_of_fold_scores(ml.clean_stays(read_table(spark, folder, "encounters")).where("label in (0, 1)"))
