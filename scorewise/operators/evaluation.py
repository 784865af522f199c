"""Classifier evaluation over scored tables: ROC, AUC, rank bins, gain, lift and confusion counts.

Every function takes a scored table (one row per scoring, with a score and a 0/1 label) and a
list of grouping columns ``by`` (model, split, fold, facility, month, ...), so one distributed
pass measures every model at once. Callers filter unusable rows first
(:func:`scorewise.tables.usable_scores`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.operators.ranking import (
    BROADCAST_MAX_ROWS, checkpoint_reliably, join_on_keys, rank_within, running_totals)


# Sums of doubles depend on the order in which partitions are combined, so they can differ in
# the last bit from run to run. Report columns built from such sums are rounded to this many
# significant digits, which makes a report reproducible whatever the partitioning.
STABLE_DIGITS = 13
# Share of a column's sum of squares below which its variance is a rounding error.
CONSTANT = 1e-12
# Cells that bin tables divide the scores from 0 to 1 into before they rank any row.
SCORE_CELLS = 4096
# Rows of one cell that a single task may sort; larger cells are ranked over many tasks.
CELL_ROWS = 1_000_000


def stable(x: Column) -> Column:
    """Round an order-dependent double sum (or a value derived from one) to STABLE_DIGITS significant digits."""
    return F.when(x.isNotNull(), F.format_string(f"%.{STABLE_DIGITS - 1}e", x).cast("double"))


def _score_order(score: str, tie_id: str | None) -> list[Column]:
    order = [F.col(score).desc()]
    if tie_id:
        order.append(F.col(tie_id).asc())
    return order


# ---------------------------------------------------------------------------------------------
# ROC and AUC
# ---------------------------------------------------------------------------------------------

def score_histogram(scores: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Positive and negative counts per distinct score within each group (map-side combined)."""
    return scores.groupBy(*by, score).agg(
        F.count(F.when(F.col(label) == 1, True)).alias("pos"),
        F.count(F.when(F.col(label) == 0, True)).alias("neg"),
    )


def roc_table(scores: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score and group, highest score first, with cumulative counts.

    Columns: ``by``, ``score``, ``pos``, ``neg``, ``tp``/``fp`` (rows scoring at least this
    score), ``P``/``Q`` (group totals) and ``next_pos``/``next_neg`` (the next lower score's
    counts, NULL on the lowest score).
    """
    hist = checkpoint_reliably(score_histogram(scores, by, score, label))     # read for cut points, then for sums
    table = running_totals(hist, by, score, ["pos", "neg"], descending=True, next_cols=["pos", "neg"])
    return (table.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .withColumnRenamed("total_pos", "P").withColumnRenamed("total_neg", "Q"))


def auc_from_roc_table(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """AUC per group from :func:`roc_table`: ``sum(neg * (2 tp - pos)) / (2 P Q)``, ties counting 1/2."""
    agg = table.groupBy(*by).agg(
        F.max("P").alias("positives"),
        F.max("Q").alias("negatives"),
        F.sum(F.col("neg").cast("double") * (F.lit(2.0) * F.col("tp") - F.col("pos"))).alias("_u2"),
    )
    denom = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*by, "positives", "negatives",
                      F.when(denom > 0, F.col("_u2") / denom).alias("auc"))


def roc_auc(scores: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC per group with its positive and negative counts; NULL when a class is absent."""
    return auc_from_roc_table(roc_table(scores, by, score, label), by)


def roc_points(table: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """ROC points from :func:`roc_table`: the origin, then one point per distinct score.

    A point other than the first and the last is dropped when its ``(pos, neg)`` equals the next
    lower score's, as in the usual "drop intermediate" rule. The origin's threshold is the
    group's highest score plus one.
    """
    is_first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    is_last = F.col("next_pos").isNull()
    repeats = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    points = table.filter(is_first | is_last | ~repeats).select(
        *by,
        F.col(score).alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("Q").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    origin = table.groupBy(*by).agg((F.max(score) + F.lit(1.0)).alias("threshold")).select(
        *by, "threshold", F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def roc_curve(scores: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """False and true positive rates at each kept distinct-score threshold, per group."""
    return roc_points(roc_table(scores, by, score, label), by, score)


def roc_summary(scores: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group: positives, negatives, auc and the number of ROC points (origin included)."""
    table = roc_table(scores, by, score, label)
    auc = auc_from_roc_table(table, by)
    counts = roc_points(table, by, score).groupBy(*by).agg(F.count(F.lit(1)).alias("roc_points"))
    return join_on_keys(auc, counts, by, "left")


# ---------------------------------------------------------------------------------------------
# Rank bins, decile and percentile tables, gain and lift
# ---------------------------------------------------------------------------------------------

def rank_rows(scores: DataFrame, by: Sequence[str], score: str = "score", tie_id: str = "score_id",
              rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """Number rows 1..N per group by score descending, ties broken by ``tie_id`` ascending."""
    return rank_within(scores, by, _score_order(score, tie_id), rank_col, size_col)


def bin_from_rank(rank: Column, size: Column, bins: int, drop_top_row: bool = False) -> Column:
    """Equal-width rank bin: ``ceil(rank * B / N)``, in exact integer arithmetic.

    With ``drop_top_row`` the bin is ``ceil((rank - 1) * B / N)`` and the top row gets no bin
    (NULL), which reproduces binning a zero-based position into left-open intervals.
    """
    r = rank - F.lit(1) if drop_top_row else rank
    b = F.floor((r * F.lit(bins) + size - F.lit(1)) / size).cast("int")
    return F.when(b >= 1, b) if drop_top_row else b


def score_bins(scores: DataFrame, by: Sequence[str], bins: int = 10, score: str = "score",
               tie_id: str = "score_id", drop_top_row: bool = False, size_col: str = "group_rows") -> DataFrame:
    """Assign each row its rank bin within its group; bin 1 holds the highest scores."""
    ranked = rank_rows(scores, by, score, tie_id, "rank", size_col)
    return ranked.withColumn("bin", bin_from_rank(F.col("rank"), F.col(size_col), bins, drop_top_row))


def score_cells(scores: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Rows, events and score sums of each group per narrow cell of scores, with the rows that rank above the cell.

    At most ``SCORE_CELLS + 2`` rows per group, whatever the size of the table. Scores outside 0 to 1 share the two outer cells.
    """
    cells = scores.groupBy(*by, _cell_of(score).alias("_cell")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(label).cast("long").alias("_events"), F.sum(score).alias("_score_sum"))
    down = Window.partitionBy(*by).orderBy(F.col("_cell").desc())
    return checkpoint_reliably(cells.select(
        "*", (F.sum("_rows").over(down) - F.col("_rows")).alias("_above"), F.sum("_rows").over(Window.partitionBy(*by)).alias("_n")))


def _cell_of(score: str) -> Column:
    """Number of a score's cell: higher scores never have a lower one. NaN ranks highest and NULL lowest."""
    # scaling by a power of two is exact, so equal scores stay together and order is kept
    cell = F.floor(F.least(F.greatest(F.col(score).cast("double"), F.lit(-0.5)), F.lit(1.0)) * F.lit(float(SCORE_CELLS)))
    return F.coalesce(F.greatest(F.when(F.col(score).isNotNull(), cell), F.lit(-1).cast("long")), F.lit(-1).cast("long"))


def bin_table(scores: DataFrame, by: Sequence[str], bins: int = 10, class_weight: float = 1.0,
              score: str = "score", label: str = "label", tie_id: str = "score_id",
              drop_top_row: bool = False, predicted_name: str = "predicted", cells: DataFrame | None = None) -> DataFrame:
    """Predicted against observed events per rank bin, one row per group and bin 1..B.

    Percentages divide by the nominal bin size ``N / B``, so they may exceed 100. Empty bins are
    kept with zero counts and a NULL mean score. ``predicted_name`` names the predicted columns
    (``predicted`` for decile tables, ``expected`` for percentile tables).

    A cell of scores that lies within one bin is added up whole; only rows of cells that a bin edge
    cuts are ranked. Tables of several bin counts can share the ``cells`` from :func:`score_cells`.
    """
    cells = score_cells(scores, by, score, label) if cells is None else cells

    def bin_at(rank: Column) -> Column:
        return bin_from_rank(rank, F.col("_n"), bins, drop_top_row)

    one_bin = bin_at(F.col("_above") + 1).eqNullSafe(bin_at(F.col("_above") + F.col("_rows")))
    whole = cells.where(one_bin).select(*by, bin_at(F.col("_above") + 1).alias("bin"), "_n", "_rows", "_events", "_score_sum")
    cut = cells.where(~one_bin)                                           # at most B - 1 cells per group
    number, largest = cut.agg(F.count(F.lit(1)), F.max("_rows")).first()
    cut = cut.select(*by, "_cell", "_above", "_n")
    rows = join_on_keys(scores.select(*by, score, label, tie_id, _cell_of(score).alias("_cell")),
                        F.broadcast(cut) if number <= BROADCAST_MAX_ROWS else cut, [*by, "_cell"])
    if (largest or 0) <= CELL_ROWS:
        ranked = rows.withColumn("_rank", F.row_number().over(
            Window.partitionBy(*by, "_cell").orderBy(*_score_order(score, tie_id))))
    else:
        ranked = rank_rows(rows, [*by, "_cell"], score, tie_id, "_rank")
    single = ranked.select(*by, bin_at(F.col("_above") + F.col("_rank")).alias("bin"), "_n", F.lit(1).cast("long").alias("_rows"),
                           F.col(label).cast("long").alias("_events"), F.col(score).alias("_score_sum"))
    per_bin = whole.unionByName(single).groupBy(*by, "bin").agg(
        F.max("_n").alias("_n"), F.sum("_rows").alias("counts"), F.sum("_events").alias("observed_count"),
        F.sum("_score_sum").alias("_score_sum"))
    # at most B rows per group: gather them once, so that empty bins need no join with a second read
    sums = F.struct("counts", "observed_count", "_score_sum")
    groups = per_bin.groupBy(*by).agg(F.max("_n").alias("_n"), F.map_from_entries(
        F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", sums)))).alias("_bins"))
    filled = groups.select(*by, "_n", "_bins", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        *by, "_n", "bin", F.try_element_at("_bins", F.col("bin")).alias("_sums")).select(*by, "_n", "bin", "_sums.*")
    nominal = F.col("_n").cast("double") / F.lit(float(bins))
    counts = F.coalesce(F.col("counts"), F.lit(0).cast("long"))
    mean = F.try_divide(F.col("_score_sum"), F.col("counts").cast("double"))
    predicted = F.coalesce(mean * F.col("counts"), F.lit(0.0))
    return filled.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        counts.alias("counts"),
        F.coalesce(F.col("observed_count"), F.lit(0).cast("long")).alias("observed_count"),
        stable(mean).alias("mean_score"),
        stable(predicted).alias(f"{predicted_name}_count"),
        stable(predicted / nominal * F.lit(100.0) * F.lit(float(class_weight))).alias(f"{predicted_name}_pct"),
        (F.coalesce(F.col("observed_count"), F.lit(0)).cast("double") / nominal * F.lit(100.0)).alias("observed_pct"),
    )


def gain_table(percentiles: DataFrame, by: Sequence[str], basis: str = "expected") -> DataFrame:
    """Cumulative gain over a bin table (at most B rows per group, so a per-group window is safe).

    ``basis="expected"`` accumulates predicted events (``expected_count``), which shows how
    the model concentrates its own predictions; ``basis="observed"`` accumulates labels, the
    textbook gain curve that shows whether the model is right.
    """
    source = "expected_count" if basis == "expected" else "observed_count"
    upto = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    n_bins = F.max("bin").over(whole)
    cumulative = F.sum(source).over(upto)
    gain = F.try_divide(cumulative.cast("double"), F.sum(source).over(whole).cast("double"))
    return percentiles.select(
        *by, "bin",
        (stable(cumulative) if basis == "expected" else cumulative).alias(f"cumulative_{basis}"),
        (stable(gain) if basis == "expected" else gain).alias("gain"),
        (F.col("bin").cast("double") / n_bins.cast("double")).alias("bins_percentage"),
    )


def lift_table(percentiles: DataFrame, by: Sequence[str], basis: str = "expected") -> DataFrame:
    """Cumulative lift (gain over population share) per bin, beside the random baseline of 1."""
    gain = gain_table(percentiles, by, basis)
    lift = F.try_divide(F.col("gain"), F.col("bins_percentage"))
    return gain.select(
        *by, "bin",
        (stable(lift) if basis == "expected" else lift).alias("cumulative_lift"),
        F.lit(1.0).alias("cumulative_random_lift"),
    )


def lift_report(percentiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """A percentile table with its cumulative expected events, gain, lift and random baseline per bin."""
    upto = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    cumulative = F.sum("expected_count").over(upto)
    gain = stable(F.try_divide(cumulative, F.sum("expected_count").over(whole)))
    share = F.col("bin").cast("double") / F.max("bin").over(whole).cast("double")
    return percentiles.select(
        *percentiles.columns,
        stable(cumulative).alias("cumulative_expected"),
        gain.alias("gain"),
        share.alias("bins_percentage"),
        stable(F.try_divide(gain, share)).alias("cumulative_lift"),
        F.lit(1.0).alias("cumulative_random_lift"),
    )


# ---------------------------------------------------------------------------------------------
# Confusion counts
# ---------------------------------------------------------------------------------------------

def confusion_matrix(scores: DataFrame, by: Sequence[str], threshold: float = 0.5, score: str = "score",
                     label: str = "label") -> DataFrame:
    """Counts per (actual, predicted) over every pair of classes seen in the group, zeros included.

    A row is predicted 1 when its score is above ``threshold``. The classes seen are the labels
    and predictions occurring in the group, so the pair list per group is bounded by 2 x 2.
    """
    counted = scores.groupBy(
        *by, F.col(label).alias("actual"), (F.col(score) > F.lit(threshold)).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))
    return complete_confusion(counted, by)


def complete_confusion(counted: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fill a table of ``(by, actual, predicted, n)`` counts to every pair of classes seen per group."""
    pairs = [(actual, predicted) for actual in (0, 1) for predicted in (0, 1)]
    wide = counted.groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))), F.lit(0)).cast("long")
        .alias(f"_n{a}{p}") for a, p in pairs])
    seen = {c: sum((F.col(f"_n{a}{p}") for a, p in pairs if c in (a, p)), F.lit(0)) > 0 for c in (0, 1)}
    cells = F.array(*[F.when(seen[a] & seen[p], F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                                         F.col(f"_n{a}{p}").alias("n"))) for a, p in pairs])
    return wide.select(*by, F.inline(F.filter(cells, lambda cell: cell.isNotNull())))


def confusion_rates(matrix: DataFrame, by: Sequence[str]) -> DataFrame:
    """Normalise a confusion matrix so each actual class's row sums to 1 (NULL for an empty class)."""
    actual_rows = Window.partitionBy(*by, "actual")
    return matrix.select(*by, "actual", "predicted",
                         F.try_divide(F.col("n").cast("double"),
                                      F.sum("n").over(actual_rows).cast("double")).alias("rate"))


def confusion_by_threshold(scores: DataFrame, by: Sequence[str], thresholds: Sequence[float],
                           score: str = "score", label: str = "label") -> DataFrame:
    """tp, fp, tn, fn per group at each threshold, in one pass over the rows."""
    aggs = []
    for i, t in enumerate(thresholds):
        above = F.col(score) > F.lit(float(t))
        pos, neg = F.col(label) == 1, F.col(label) == 0
        aggs += [
            F.count(F.when(above & pos, True)).alias(f"tp_{i}"),
            F.count(F.when(above & neg, True)).alias(f"fp_{i}"),
            F.count(F.when(~above & neg, True)).alias(f"tn_{i}"),
            F.count(F.when(~above & pos, True)).alias(f"fn_{i}"),
        ]
    wide = scores.groupBy(*by).agg(*aggs)
    per_threshold = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"),
                 F.col(f"tn_{i}").alias("tn"), F.col(f"fn_{i}").alias("fn"))
        for i, t in enumerate(thresholds)])
    return wide.select(*by, F.inline(per_threshold))


# ---------------------------------------------------------------------------------------------
# Correlation
# ---------------------------------------------------------------------------------------------

def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` (diagonal included), pairwise-complete.

    Each column is first shifted by its overall mean, which keeps the sums accurate. One pass then adds up, as matrix
    products of the values and of the marks of present values, what every pair needs, so hundreds of columns are no
    harder to plan than two. NaN counts as missing. A pair with fewer than two complete rows or a constant column gives
    NULL. Booleans count as 0/1, decimals as doubles.
    """
    cols = list(columns)
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    means = values.agg(*[F.avg(c).alias(c) for c in cols]).first()       # one row of column means
    shift = np.array([means[c] or 0.0 for c in cols])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, len(cols), len(cols)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - shift
            present = ~np.isnan(x)
            x, present = np.where(present, x, 0.0), present.astype(float)
            total += [present.T @ present, x.T @ present, (x * x).T @ present, x.T @ x]
        n, sums, squares, products = total
        rows = np.stack((n, sums, squares, sums.T, squares.T, products), axis=1).reshape(len(cols), -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cols))), pa.array(rows.tolist(), pa.list_(pa.float64()))], ["x", "sums"])

    def correlate(parts: pd.DataFrame) -> pd.DataFrame:
        n, x, xx, y, yy, xy = np.sum(parts["sums"].tolist(), axis=0).reshape(6, -1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sxx, syy = xx - x * x / n, yy - y * y / n
            r = np.clip((xy - x * y / n) / np.sqrt(sxx * syy), -1.0, 1.0)
        varies = (sxx > CONSTANT * xx) & (syy > CONSTANT * yy)  # all that rounding leaves of a constant is below that
        own = int(parts["x"].iloc[0])
        r[own] = 1.0
        return pd.DataFrame({"column_x": cols[own], "column_y": cols, "correlation": pd.Series(r).where(pd.Series(varies)).astype("Float64")})

    nothing = df.sparkSession.range(len(cols)).select(F.col("id").alias("x"), F.array_repeat(F.lit(0.0), 6 * len(cols)).alias("sums"))
    return (values.mapInArrow(add_up, "x long, sums array<double>").union(nothing)  # an empty table has no parts
            .groupBy("x").applyInPandas(correlate, "column_x string, column_y string, correlation double"))
