"""Compare, report and tune models that the caller brings: any ``pyspark.ml`` estimator or fitted model.

A classifier is anything whose ``transform`` adds a ``probability`` vector, as MLlib's classifiers do.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasProbabilityCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.operators import evaluation as ev
from scorewise.operators.modeling import FIT_THREADS, in_parallel, score_with_models
from scorewise.operators.ranking import broadcast_if_small, checkpoint_reliably, join_on_keys
from scorewise.operators.trees import score_with_trees


def probability_vector(score: Column) -> Column:
    """The vector that MLlib's classifiers give for a probability of label 1; NULL stays NULL."""
    return F.when(score.isNotNull(), array_to_vector(F.array(1 - score, score)))


def fit_models(estimators: Mapping[str, Estimator], train: DataFrame) -> dict[str, Model]:
    """Fit every estimator on the same rows, side by side."""
    return dict(zip(estimators, in_parallel([lambda e=e: e.fit(train) for e in estimators.values()])))


def compare_models(models: Mapping[str, Transformer], rows: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """AUC of every fitted model on train and test rows: ``model_name, auc_train, auc_test``.

    ``split`` says ``train`` or ``test``. An AUC is NULL where a split lacks a class; rows without a score are left out.
    """
    scored = score_with_models(models, rows, [split, label]).where("score IS NOT NULL")
    auc = ev.roc_auc(scored, ["model_name", split], "score", label)
    wide = auc.groupBy("model_name").agg(*[F.max(F.when(F.col(split) == s, F.col("auc"))).alias(f"auc_{s}") for s in ("train", "test")])
    names = rows.sparkSession.createDataFrame([(name,) for name in models], "model_name string")
    return names.join(wide, "model_name", "left")


def model_report(models: Mapping[str, Transformer], rows: DataFrame, split: str = "split", label: str = "label") -> DataFrame:
    """ROC points and AUC of fitted models on each split: ``model_name, split, threshold, fpr, tpr, auc``."""
    by = ["model_name", split]
    scored = score_with_models(models, rows, [split, label]).where("score IS NOT NULL")
    table = checkpoint_reliably(ev.roc_table(scored, by, "score", label))
    auc = ev.auc_from_roc_table(table, by).select(*by, "auc")
    return join_on_keys(ev.roc_points(table, by), auc, by)


class StoredTree(Transformer, HasProbabilityCol):
    """A stored decision tree as a fitted classifier. Rows that meet a NULL on their way get no probability."""

    def __init__(self, nodes: DataFrame, features: Sequence[str]):
        super().__init__()
        known = F.when(F.col("split_threshold").isNotNull(), F.col("split_feature"))
        self._nodes, self._features = nodes.withColumn("split_feature", known), list(features)
        self._setDefault(probabilityCol="probability")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # scoring keeps one column of each row, so all of them travel as one
        whole = dataset.select(F.struct(*dataset.columns).alias("_row"), *self._features)
        scored = score_with_trees(whole, self._nodes, self._features, "_row")
        return scored.select("_row.*", probability_vector(F.col("score")).alias(self.getOrDefault("probabilityCol")))


class RiskTable(Estimator, HasInputCol, HasLabelCol, HasProbabilityCol):
    """Scores a row with the share of label 1 among training rows that have the same value in one column.

    NULL is a value of its own, and values that training rows don't have get the share of all training rows.
    Tables for several columns (``fit`` with a list of parameters) are learned in one pass.
    """

    def __init__(self, inputCol: str | None = None, labelCol: str = "label"):
        super().__init__()
        self._setDefault(labelCol="label", probabilityCol="probability")
        self._set(**{"labelCol": labelCol} | ({"inputCol": inputCol} if inputCol else {}))

    def _fit(self, dataset: DataFrame) -> RiskTableModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, RiskTableModel]]:
        fits = [self.copy(params) for params in paramMaps]
        cells = [F.struct(F.lit(i).alias("fit"), value_key(fit.getInputCol()).alias("value"), F.col(fit.getLabelCol()).alias("label"))
                 for i, fit in enumerate(fits)]
        tables = checkpoint_reliably(dataset.select(F.inline(F.array(*cells))).groupBy("fit", "value").agg(
            F.count("label").alias("rows"), F.sum("label").alias("positives")))
        shares = {r.fit: r.share for r in tables.groupBy("fit").agg(
            F.try_divide(F.sum("positives"), F.sum("rows")).alias("share")).collect()}  # one row per fit
        for i, fit in enumerate(fits):
            model = RiskTableModel(tables.where(F.col("fit") == i).drop("fit"), shares.get(i))
            yield i, fit._copyValues(model)


def value_key(column: str) -> Column:
    """A value as text that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("NULL"))


class RiskTableModel(Model, HasInputCol, HasLabelCol, HasProbabilityCol):
    """A fitted :class:`RiskTable`; ``table`` holds ``value, rows, positives``."""

    def __init__(self, table: DataFrame, share: float | None):
        super().__init__()
        self._setDefault(labelCol="label", probabilityCol="probability")
        self.table, self.share = table, share

    def _transform(self, dataset: DataFrame) -> DataFrame:
        risks = broadcast_if_small(self.table.select(F.col("value").alias("_value"), (F.col("positives") / F.col("rows")).alias("_risk")))
        score = F.coalesce("_risk", F.lit(self.share).cast("double"))
        return dataset.join(risks, value_key(self.getInputCol()) == F.col("_value"), "left").select(
            *dataset.columns, probability_vector(score).alias(self.getOrDefault("probabilityCol")))


@dataclass
class Tuned:
    """Mean metric of each candidate over the folds, the number of the best one, and its model fitted on all rows."""

    means: list[float]
    best: int
    model: Model


def tune(candidates: Sequence[tuple[Estimator, dict]], rows: DataFrame, evaluator: Evaluator, fold: str = "fold", folds: int = 4,
         threads: int = FIT_THREADS) -> Tuned:
    """Try any estimators, each with any parameters, on folds 0 to ``folds - 1``; the first candidate wins a tie."""

    def measure(estimator: Estimator, params: dict, held_out: int) -> float:
        model = estimator.fit(rows.where(F.col(fold) != held_out), params)
        return evaluator.evaluate(model.transform(rows.where(F.col(fold) == held_out)))

    metrics = in_parallel([lambda e=e, p=p, f=f: measure(e, p, f) for e, p in candidates for f in range(folds)], threads)
    means = [sum(metrics[i:i + folds]) / folds for i in range(0, len(metrics), folds)]
    best = means.index((max if evaluator.isLargerBetter() else min)(means))
    estimator, params = candidates[best]
    return Tuned(means, best, estimator.fit(rows, params))
