"""Turn scores into probabilities that never fall as the score rises, one calibration per model."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators.modeling import in_parallel
from scorewise.operators.ranking import checkpoint_reliably


def fit_calibrations(scores: DataFrame, by: str = "model_name", score: str = "score", label: str = "label") -> dict[str, IsotonicRegressionModel]:
    """The non-decreasing function of the score with the least squared distance from the labels, per model.

    Rows need a real score and a label of 0 or 1. Equal scores are combined first; ranges of scores are then pooled side by
    side and merged, so the fit works on distinct scores, not on rows.
    """
    points = checkpoint_reliably(scores.groupBy(F.col(by).alias("_model"), F.col(score).alias("_score")).agg(
        F.avg(label).alias("_rate"), F.count(label).cast("double").alias("_rows")))
    models = sorted(row[0] for row in points.select("_model").distinct().collect())
    fit = IsotonicRegression(featuresCol="_score", labelCol="_rate", weightCol="_rows")
    return dict(zip(models, in_parallel([lambda m=m: fit.fit(points.where(F.col("_model") == m)) for m in models])))


def save_calibrations(spark: SparkSession, calibrations: dict[str, IsotonicRegressionModel], path: str) -> None:
    """Save every calibration in a numbered folder of its own, and which model it belongs to."""
    for number, model in enumerate(calibrations.values()):
        model.save(f"{path}/{number}")
    spark.createDataFrame(list(enumerate(calibrations)), "number int, name string").write.parquet(f"{path}/names")


def load_calibrations(spark: SparkSession, path: str) -> dict[str, IsotonicRegressionModel]:
    """Read what :func:`save_calibrations` wrote."""
    return {row.name: IsotonicRegressionModel.load(f"{path}/{row.number}") for row in spark.read.parquet(f"{path}/names").collect()}


def calibrate(scores: DataFrame, calibrations: dict[str, IsotonicRegressionModel], by: str = "model_name", score: str = "score") -> DataFrame:
    """Add ``calibrated_score``, NULL for models without a calibration, in one pass over the rows.

    Between two scores that the calibration was learned from it runs in a straight line, and beyond them it stays level.
    """
    out, value = scores, F.lit(None).cast("double")
    for number, (name, model) in enumerate(calibrations.items()):
        own, fitted = f"_own{number}", f"_fitted{number}"
        out = model.copy().setFeaturesCol(own).setPredictionCol(fitted).transform(
            out.withColumn(own, F.when(F.col(by) == name, F.col(score)))).drop(own)
        value = F.when(F.col(by) == name, F.col(fitted)).otherwise(value)
    return out.select(*scores.columns, value.alias("calibrated_score"))
