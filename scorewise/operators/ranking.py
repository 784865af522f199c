"""Exact ranks and running totals within groups, without moving a whole group into one task.

``Window.partitionBy(group).orderBy(score)`` sends every row of a group to a single task, and
``Window.orderBy`` without a partition sends the whole table to one task. Both fail when one
model or split holds a third of a very large table. The helpers here instead:

1. range-partition on (group keys, order keys). Callers end the order keys with a unique id
   where ties must be broken, so even a heavily tied score spreads over many partitions;
2. number (or sum) rows inside each range partition and checkpoint that result reliably, so the
   per-partition counts and the rows they describe come from one materialisation, also when an
   executor is lost and a stage is recomputed;
3. aggregate a small table of per-(partition, group) counts or sums (at most partitions + groups
   rows), turn it into offsets with a window over that small table, and add the offsets back
   with a join that is broadcast only after its row count has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the partition index above bit 33 and the row number below.
_ROW_BITS = 33
# Largest small side that is broadcast after its row count has been checked.
BROADCAST_MAX_ROWS = 2_000_000

_SEQ, _PART, _FIRST, _CNT, _START, _TOTAL, _POS = (
    "__seq", "__part", "__first", "__cnt", "__start", "__total", "__pos")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used as the number of range partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` has been counted and holds at most ``max_rows`` rows.

    Larger inputs are returned unhinted so the planner falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other, so a NULL group is a group of its own."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
                               *[F.col(c) for c in joined.columns if c not in keys and not c.startswith("__r_")])
    return joined.drop(*[f"__r_{k}" for k in keys])


def _range_keys(by: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(c) for c in by] + list(order)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str = "rank",
                size_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based row number of each row within its ``by`` group along ``order``.

    ``order`` must be a total order (end it with a unique id) for the numbering to be unique
    and independent of partitioning. ``size_col`` optionally receives the group's row count.
    """
    by = list(by)
    keys = _range_keys(by, order)
    # without an explicit count, adaptive execution may merge small ranges at run time; the
    # partition ids are read after the checkpoint, so any final count is consistent
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    numbered = (ranged
                .sortWithinPartitions(*keys)
                .withColumn(_SEQ, F.monotonically_increasing_id()))
    numbered = checkpoint_reliably(numbered).withColumn(_PART, F.shiftright(F.col(_SEQ), _ROW_BITS))

    stats = numbered.groupBy(_PART, *by).agg(F.min(_SEQ).alias(_FIRST), F.count(F.lit(1)).alias(_CNT))
    earlier = Window.partitionBy(*by).orderBy(_PART)
    stats = stats.select(
        _PART, *by, _FIRST,
        (F.sum(_CNT).over(earlier) - F.col(_CNT)).alias(_START),
        F.sum(_CNT).over(Window.partitionBy(*by)).alias(_TOTAL),
    )
    out = join_on_keys(numbered, broadcast_if_small(stats), [_PART] + by)
    out = out.withColumn(rank_col, F.col(_SEQ) - F.col(_FIRST) + F.col(_START) + F.lit(1))
    if size_col:
        out = out.withColumnRenamed(_TOTAL, size_col)
    return out.drop(_SEQ, _PART, _FIRST, _START, _TOTAL)


def value_bucket_splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    """Bucket edges for ``column`` at approximate quantiles: ``-inf``, the cut points, ``+inf``.

    The cut points come from one pass over ``df``; at most ``buckets - 1`` distinct values are
    brought to the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    return [float("-inf")] + [c for c in cuts if c == c and abs(c) != float("inf")] + [float("inf")]


def running_totals(df: DataFrame, by: Sequence[str], order_col: str, value_cols: Sequence[str],
                   descending: bool = True, cum_prefix: str = "cum_", total_prefix: str = "total_",
                   next_cols: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` along ``order_col`` within each ``by`` group.

    ``order_col`` must be unique within a group (for example one row per distinct score). For
    every value column ``c`` the result gains ``cum_prefix + c`` (sum over the rows up to and
    including this one) and ``total_prefix + c`` (the group's total). Each column in
    ``next_cols`` gains ``next_<c>``: its value on the following row of the group, NULL on the
    group's last row.

    Rows are cut into value buckets at approximate quantiles of ``order_col`` and hash
    partitioned once on (bucket, group), so the per-bucket window reuses that partitioning and
    needs no second shuffle; a group holding most of the rows still spreads over all buckets.
    Bucket totals become offsets through a small table joined back after its size is checked.
    """
    by, value_cols, next_cols = list(by), list(value_cols), list(next_cols)
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    splits = value_bucket_splits(df, order_col, n_parts)
    n_buckets = len(splits) - 1
    source = df if dict(df.dtypes)[order_col] == "double" else df.withColumn(order_col, F.col(order_col).cast("double"))
    # a JVM binary search places each row, cheap even for thousands of buckets; NaN and NULL
    # go to one extra bucket after the others
    if n_buckets > 1:
        bucketed = Bucketizer(splits=splits, inputCol=order_col, outputCol="__bucket",
                              handleInvalid="keep").transform(source)
    else:
        bucketed = source.withColumn("__bucket", F.lit(0.0))
    asc_bucket = F.col("__bucket").cast("int")
    bucket = (F.lit(n_buckets - 1) - asc_bucket) if descending else asc_bucket
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    keyed = bucketed.withColumn(_PART, bucket).drop("__bucket")
    ranged = keyed.repartition(partitions, _PART, *by) if partitions else keyed.repartition(_PART, *by)
    local = Window.partitionBy(_PART, *by).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.select(
        "*",
        *[F.sum(c).over(upto).alias(f"__loc_{c}") for c in value_cols],
        *[F.lead(c).over(local).alias(f"__nxt_{c}") for c in next_cols],
        F.row_number().over(local).alias(_POS),
    )
    ranged = checkpoint_reliably(ranged)

    stats = ranged.groupBy(_PART, *by).agg(
        *[F.sum(c).alias(f"__tot_{c}") for c in value_cols],
        *[F.max(F.when(F.col(_POS) == 1, F.col(c))).alias(f"__first_{c}") for c in next_cols],
    )
    earlier = Window.partitionBy(*by).orderBy(_PART)
    whole = Window.partitionBy(*by)
    stats = stats.select(
        _PART, *by,
        *[(F.sum(f"__tot_{c}").over(earlier) - F.col(f"__tot_{c}")).alias(f"__off_{c}") for c in value_cols],
        *[F.sum(f"__tot_{c}").over(whole).alias(f"{total_prefix}{c}") for c in value_cols],
        *[F.lead(f"__first_{c}").over(earlier).alias(f"__nf_{c}") for c in next_cols],
    )
    out = join_on_keys(ranged, broadcast_if_small(stats), [_PART] + by)
    out = out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__loc_{c}") + F.col(f"__off_{c}")).alias(f"{cum_prefix}{c}") for c in value_cols],
        *[F.col(f"{total_prefix}{c}") for c in value_cols],
        *[F.coalesce(F.col(f"__nxt_{c}"), F.col(f"__nf_{c}")).alias(f"next_{c}") for c in next_cols],
    )
    return out
