"""Loading the scoring tables and the row filters every evaluation shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENCOUNTER_FEATURES = ["age", "length_of_stay", "prior_visits", "lab_glucose", "lab_creatinine",
                      "is_emergency", "charge_amount"]
ENCOUNTER_LABEL = "readmitted_30d"
SCORE_GROUP = ["model_name", "split"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def usable_condition(score: str = "score", label: str = "label") -> Column:
    """Rows that can be ranked and counted: a real (non-NULL, non-NaN) score and a 0/1 label."""
    return F.col(score).isNotNull() & ~F.isnan(F.col(score)) & F.col(label).isin(0, 1)


def usable_scores(scores: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Keep the rows of a scored table that evaluation can use; repeated scorings are kept."""
    return scores.filter(usable_condition(score, label))


def distinct_stays(encounters: DataFrame) -> DataFrame:
    """One row per ``encounter_id``; rows sharing an id are exact copies of one stay."""
    return encounters.dropDuplicates(["encounter_id"])


def split_stays(stays: DataFrame, label: str = ENCOUNTER_LABEL) -> tuple[DataFrame, DataFrame]:
    """Training stays (id mod 5 <> 0) and held-out stays (id mod 5 = 0), both with a 0/1 label."""
    labelled = stays.filter(F.col(label).isin(0, 1))
    held_out = F.pmod(F.col("encounter_id"), F.lit(5)) == 0
    return labelled.filter(~held_out), labelled.filter(held_out)
