"""Jobs that explain scores and audit models, and the messages that carry reports to their readers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions import text
from scorewise.operators import comparison, explanations, modeling as ml, segments
from scorewise.plans.encounters import TREE_FEATURES
from scorewise.session import work_dir
from scorewise.tables import ENCOUNTER_FEATURES, distinct_stays, read_table, usable_scores

log = logging.getLogger(__name__)


def score_explanations_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far every feature raised or lowered each stay's score under the stored trees."""
    stays = distinct_stays(read_table(spark, folder, "encounters").select("encounter_id", *TREE_FEATURES))
    return explanations.explain_scores(stays, read_table(spark, folder, "tree_nodes"), TREE_FEATURES)


def feature_effects(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trees' mean score over all stays as one feature crosses each of its thresholds."""
    stays = distinct_stays(read_table(spark, folder, "encounters").select("encounter_id", *TREE_FEATURES))
    return explanations.feature_effects(stays, read_table(spark, folder, "tree_nodes"), TREE_FEATURES)


def paired_auc_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one model ranks held-out stays better than another beyond chance, from each stay's latest usable score."""
    test = usable_scores(read_table(spark, folder, "model_scores").where("split = 'test'"))
    latest = test.groupBy("encounter_id", "model_name").agg(F.max(F.struct("scored_ts", "score_id", "score", "label")).alias("_last"))
    return comparison.paired_auc(latest.select("encounter_id", "model_name", "_last.score", "_last.label"))


def subgroup_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of held-out stays, by one or two traits, for which a model expects too many or too few readmissions."""
    scores = usable_scores(read_table(spark, folder, "model_scores").where("split = 'test' AND score BETWEEN 0 AND 1"))
    stays = distinct_stays(read_table(spark, folder, "encounters").select("encounter_id", "age", "facility_code", "is_emergency", "prior_visits"))
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    traits = {"age_decade": F.when(F.abs("age") < float("inf"), decade), "facility": text.strip_whitespace(F.col("facility_code")),
              "is_emergency": F.col("is_emergency").cast("string"), "prior_visits": F.col("prior_visits").cast("string")}
    return comparison.subgroup_audit(scores.select("encounter_id", "model_name", "score", "label").join(stays, "encounter_id"), traits)


def facility_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission probability of every fifth stay, by its facility's own model where that has enough training stays.

    The fitted models are saved as one table keyed by facility; the model that the other facilities share has a NULL key.
    """
    stays = ml.clean_stays(read_table(spark, folder, "encounters"), keep=["facility_code"])
    stays = stays.withColumn("facility", text.strip_whitespace(F.col("facility_code"))).drop("facility_code")
    scored = F.pmod("encounter_id", F.lit(5)) == 0
    path = work_dir(spark, "facility-models")
    segments.fit_segments(stays.where(~scored & F.col("label").isin(0, 1)), "facility", ENCOUNTER_FEATURES).write.parquet(path)
    return segments.score_segments(stays.where(scored), spark.read.parquet(path), "facility", ENCOUNTER_FEATURES).select(
        "encounter_id", "facility", "label", "own_model", "train_rows", "score").withColumnRenamed("train_rows", "train_stays")


def report_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole message of each narrative: its text, then its report's lists, rendered for the HTML channel.

    Markup tokens without a replacement are written and logged.
    """
    lists = text.ordered_items(read_table(spark, folder, "list_entries"), ["report_id", "list_name"])
    forms = F.struct("list_name", text.bulleted_list(F.col("items")).alias("markup"), text.newline_list(F.col("items")).alias("plain"))
    reports = lists.groupBy(F.col("report_id").alias("_report")).agg(F.array_sort(F.collect_list(forms)).alias("_lists"))  # a report's lists
    narratives = read_table(spark, folder, "narratives").select("narrative_id", "report_id", "channel", "template")
    joined = narratives.join(reports, F.col("report_id") == F.col("_report"), "left")
    form = F.when(F.col("channel").eqNullSafe(F.lit("HTML")), F.col("_lists.markup")).otherwise(F.col("_lists.plain"))
    messages = joined.select("narrative_id", "report_id", "channel", F.concat("template", F.coalesce(F.array_join(form, ""), F.lit(""))).alias("template"))
    audit = work_dir(spark, "unknown_markup_tokens")
    text.unknown_token_counts(messages).write.parquet(audit)
    found = spark.read.parquet(audit).agg(F.count("*").alias("tokens"), F.sum("n").alias("uses")).first()
    if found["tokens"]:
        log.warning("%d markup tokens have no replacement (%d uses); all are listed in %s", found["tokens"], found["uses"], audit)
    return messages.select("narrative_id", "report_id", "channel", text.render_markup(F.col("template"), F.col("channel")).alias("message"))
