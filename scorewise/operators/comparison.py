"""Statistics on scored tables: whether two models' AUCs really differ, and where a model misjudges a group."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.operators.ranking import checkpoint_reliably, running_totals

PAIR = ["model_a", "model_b"]
Z_95 = 1.96


def _placements(cells: DataFrame, side: str) -> DataFrame:
    """Share of the other label's stays that each score of one model beats (label 1) or loses to (label 0), ties counting half."""
    score = f"score_{side}"
    table = checkpoint_reliably(cells.groupBy(*PAIR, score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    sums = running_totals(table, PAIR, score, ["pos", "neg"])
    below = F.col("total_neg") - F.col("cum_neg") + F.col("neg") / 2
    above = F.col("cum_pos") - F.col("pos") / 2
    return sums.select(*PAIR, score, F.try_divide(below, F.col("total_neg")).alias(f"beaten_{side}"),
                       F.try_divide(above, F.col("total_pos")).alias(f"beating_{side}"))


def paired_auc(scores: DataFrame, id_col: str = "encounter_id", model: str = "model_name", score: str = "score",
               label: str = "label") -> DataFrame:
    """AUCs of every two models over the stays that both scored, with the standard error and 95 % range of their difference.

    ``scores`` has one row per stay and model. Stays that two models label differently don't count for them. The
    error comes from the variance of each stay's placement under one model minus that under the other. AUCs are NULL
    where a label is absent, the error and range where one has under two stays.
    """
    entry = F.struct(F.col(model).alias("model"), F.col(score).cast("double").alias("score"), F.col(label).alias("label"))
    stays = scores.groupBy(id_col).agg(F.array_sort(F.collect_list(entry)).alias("_scored"))  # one entry per model
    pairs = stays.select(F.explode("_scored").alias("a"), "_scored").select("a", F.explode("_scored").alias("b")).where(
        "a.model < b.model AND a.label = b.label")
    cells = checkpoint_reliably(pairs.groupBy(
        F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"),
        (F.col("a.score") + 0.0).alias("score_a"), (F.col("b.score") + 0.0).alias("score_b")).agg(
        F.count(F.when(F.col("a.label") == 1, 1)).alias("pos"), F.count(F.when(F.col("a.label") == 0, 1)).alias("neg")))
    placed = (cells.join(_placements(cells, "a"), [*PAIR, "score_a"]).join(_placements(cells, "b"), [*PAIR, "score_b"])
              .withColumns({"d_pos": F.col("beaten_a") - F.col("beaten_b"), "d_neg": F.col("beating_a") - F.col("beating_b")}))
    sums = placed.groupBy(*PAIR).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        *[F.sum(F.col("pos") * F.col(f"beaten_{side}")).alias(f"_auc_{side}") for side in "ab"],
        *[F.sum(F.col(n) * F.pow(f"d_{n}", F.lit(power))).alias(f"_{n}{power}") for n in ("pos", "neg") for power in (1, 2)])

    def variance_of_mean(name: str, count: str) -> Column:
        n = F.col(count)
        squares = F.greatest(F.col(f"_{name}2") - F.pow(f"_{name}1", F.lit(2)) / n, F.lit(0.0))
        return F.when(n > 1, F.try_divide(squares, (n - 1) * n))

    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    out = sums.select(*PAIR, "positives", "negatives",
                      *[F.when(both, F.try_divide(f"_auc_{side}", "positives")).alias(f"auc_{side}") for side in "ab"],
                      F.sqrt(variance_of_mean("pos", "positives") + variance_of_mean("neg", "negatives")).alias("standard_error"))
    gap, reach = F.col("auc_a") - F.col("auc_b"), F.col("standard_error") * Z_95
    return out.withColumns({"low": gap - reach, "high": gap + reach})


def subgroup_audit(rows: DataFrame, traits: Mapping[str, Column], model: str = "model_name", score: str = "score",
                   label: str = "label") -> DataFrame:
    """Expected and observed events of every group of rows that share one trait or two, per model.

    ``excess`` is their difference in standard deviations of the observed count if the scores were right; NULL if
    that is 0. Traits are text, and NULL is a value of its own. Rows are added up by all traits at once before the groups are formed.
    """
    names = sorted(traits)
    chance = F.col(score)
    cells = rows.select(model, score, label, *[traits[name].alias(f"_{name}") for name in names]).groupBy(
        model, *[f"_{name}" for name in names]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(chance).alias("e"), F.sum(F.col(label).cast("long")).alias("o"), F.sum(chance * (1 - chance)).alias("v"))
    none = F.lit(None).cast("string")
    groups = [(name, None) for name in names] + list(combinations(names, 2))
    keys = F.array(*[F.struct(F.lit(a).alias("trait_1"), F.col(f"_{a}").alias("value_1"), (F.lit(b) if b else none).alias("trait_2"),
                              (F.col(f"_{b}") if b else none).alias("value_2")) for a, b in groups])
    totals = cells.select(model, "n", "e", "o", "v", F.inline(keys)).groupBy(model, "trait_1", "value_1", "trait_2", "value_2").agg(
        F.sum("n").alias("scorings"), F.sum("e").alias("expected"), F.sum("o").alias("observed"), F.sum("v").alias("_v"))
    return totals.select("*", F.when(F.col("_v") > 0, (F.col("observed") - F.col("expected")) / F.sqrt("_v")).alias("excess")).drop("_v")
