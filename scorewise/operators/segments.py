"""A classifier for every segment of a table, all learned in one pass however large one segment is."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.operators.ranking import broadcast_if_small, checkpoint_reliably

RIDGE = 1e-3


def discriminant(sums: pd.DataFrame, size: int) -> np.ndarray:
    """Constant and factors of the log-odds from each label's count, sums and products (linear discriminant analysis)."""
    upper = np.triu_indices(size + 1)
    products = {}
    for label, cells in zip(sums["label"], sums["products"]):
        products[label] = np.zeros((size + 1, size + 1))
        products[label][upper] = cells
    if set(products) != {0, 1}:
        return np.full(size + 1, np.nan)
    means = {k: p[0, 1:] / p[0, 0] for k, p in products.items()}
    spread = sum(np.triu(p[1:, 1:]) + np.triu(p[1:, 1:], 1).T - p[0, 0] * np.outer(means[k], means[k]) for k, p in products.items())
    rows = products[0][0, 0] + products[1][0, 0]
    factors = np.linalg.solve(spread / rows + RIDGE * np.eye(size), means[1] - means[0])
    constant = np.log(products[1][0, 0] / products[0][0, 0]) - factors @ (means[0] + means[1]) / 2
    return np.concatenate(([constant], factors))


def fit_segments(train: DataFrame, segment: str, features: Sequence[str], label: str = "label", least: int = 100) -> DataFrame:
    """A model for each segment with ``least`` rows of each label, and one of all rows for the others.

    Returns ``segment, own_model, train_rows, centre, scale, factors``; the shared model has ``own_model`` false and a NULL segment.
    Features are numbers; a missing one counts as average. Rows are added up, never gathered. Factors are NULL if a label is absent.
    """
    size = len(features)
    stats = train.agg(*[F.avg(F.when(~F.isnan(f), F.col(f))).alias(f"a{i}") for i, f in enumerate(features)],
                      *[F.stddev_pop(F.when(~F.isnan(f), F.col(f))).alias(f"s{i}") for i, f in enumerate(features)]).first()
    centre = [float(stats[f"a{i}"] or 0.0) for i in range(size)]
    scale = [float(stats[f"s{i}"] or 1.0) for i in range(size)]
    parts = [F.lit(1.0), *[F.coalesce((F.nanvl(f, F.lit(c)) - c) / s, F.lit(0.0)) for f, c, s in zip(features, centre, scale)]]
    placed = train.select(segment, label, *[part.alias(f"x{i}") for i, part in enumerate(parts)])
    cells = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
    sums = checkpoint_reliably(placed.groupBy(segment, label).agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}_{j}") for i, j in cells]))
    names = [f"p{i}_{j}" for i, j in cells]
    enough = sums.groupBy(segment).agg(((F.count("*") == 2) & (F.min("p0_0") >= least)).alias("own_model"))
    renamed = enough.select(F.col(segment).alias("_segment"), "own_model").where("own_model")
    own = sums.join(broadcast_if_small(renamed), F.col(segment).eqNullSafe(F.col("_segment"))).select(
        F.col(segment).alias("segment"), "own_model", F.col(label).alias("label"), F.array(*names).alias("products"))
    shared = sums.groupBy(label).agg(*[F.sum(name).alias(name) for name in names]).select(
        F.lit(None).cast(dict(train.dtypes)[segment]).alias("segment"), F.lit(False).alias("own_model"),
        F.col(label).alias("label"), F.array(*names).alias("products"))

    def solve(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        factors = discriminant(group, size)
        rows = int(round(sum(cells[0] for cells in group["products"])))
        return pd.DataFrame({"segment": [key[0]], "own_model": [key[1]], "train_rows": [rows], "centre": [centre], "scale": [scale],
                             "factors": [None if np.isnan(factors).any() else factors.tolist()]})

    return own.unionByName(shared).groupBy("segment", "own_model").applyInPandas(  # two rows a group
        solve, f"segment {dict(train.dtypes)[segment]}, own_model boolean, train_rows long, centre array<double>, scale array<double>, factors array<double>")


def score_segments(rows: DataFrame, models: DataFrame, segment: str, features: Sequence[str]) -> DataFrame:
    """Add ``own_model``, ``train_rows`` and ``score``, the probability of label 1 by the model of the row's segment."""
    own = broadcast_if_small(models.where("own_model").select(
        F.col("segment").alias("_segment"), F.struct("own_model", "train_rows", "centre", "scale", "factors").alias("_own")))
    shared = models.where("NOT own_model").first()
    if shared is None:
        return rows.select("*", F.lit(False).alias("own_model"), F.lit(0).cast("long").alias("train_rows"), F.lit(None).cast("double").alias("score"))
    other = F.struct(F.lit(False).alias("own_model"), F.lit(shared["train_rows"]).cast("long").alias("train_rows"),
                     *[F.lit(shared[name]).cast("array<double>").alias(name) for name in ("centre", "scale", "factors")])
    joined = rows.join(own, F.col(segment).eqNullSafe(F.col("_segment")), "left").withColumn("_model", F.coalesce("_own", other))
    model = F.col("_model")
    odds = model["factors"][0]
    for i, name in enumerate(features):
        average = model["centre"][i]
        odds += model["factors"][i + 1] * (F.coalesce(F.nanvl(name, average), average) - average) / model["scale"][i]
    return joined.select(*rows.columns, model["own_model"].alias("own_model"), model["train_rows"].alias("train_rows"),
                         (1 / (1 + F.exp(-odds))).alias("score"))
