"""Structured Streaming jobs: landing the extract, scoring arriving stays, running counts.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off: file sources remember which files were read, the Parquet sink commits each micro-batch
once (readers only see committed files), and count tables are written per micro-batch id, so
a replayed batch overwrites its own output instead of adding to it.

Running counts are kept as per-batch partial counts (a map-side combine of each micro-batch)
rather than in the state store: the partial tables grow with the number of batches, not with
the number of distinct keys held in executor memory, and the current totals are one grouped
sum away.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scorewise.operators.evaluation import complete_confusion
from scorewise.operators.trees import score_with_trees
from scorewise.sources.files import folder_exists
from scorewise.tables import usable_condition

log = logging.getLogger(__name__)


def read_folder_stream(spark: SparkSession, source_dir: str, schema: T.StructType | str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Every decimal column as the nearest double; other columns unchanged."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.DecimalType)
                       else F.col(f.name) for f in df.schema.fields])


def start_append(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once commits tracked in ``checkpoint_dir``."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start(sink_dir)


def finish(query: StreamingQuery, timeout_s: float) -> None:
    """Wait until a query has taken in all that was there; stop it and raise if that takes longer.

    What it wrote so far stays, and a restart with the same checkpoint goes on from there.
    """
    if not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s:g} seconds; its output is incomplete")


def landing_stream(spark: SparkSession, source_dir: str, schema: T.StructType | str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw-layer form of an arriving extract: rows unchanged, decimals as doubles."""
    return decimals_as_doubles(read_folder_stream(spark, source_dir, schema, max_files_per_trigger))


def score_stream(stays: DataFrame, nodes: DataFrame, features: Sequence[str], id_col: str = "encounter_id") -> DataFrame:
    """Score each distinct arriving stay once with every stored tree.

    Repeated stays are dropped with streaming deduplication on ``id_col`` (the key set lives in
    the state store, partitioned across executors; sessions made by :func:`scorewise.session.local_session`
    keep it in RocksDB on disk, as a cluster's should); the trees are compiled into column
    expressions (see :func:`scorewise.operators.trees.score_with_trees`), so scoring adds no
    shuffle of the stay rows.
    """
    distinct = stays.select(id_col, *features).dropDuplicates([id_col])
    return score_with_trees(distinct, nodes, features, id_col)


def start_partial_counts(df: DataFrame, keys: Sequence[str | Column], aggs: Sequence[Column], sink_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's grouped partial counts to ``sink_dir/batch_id=<id>``.

    A replayed micro-batch (after a failure) overwrites its own folder, so every batch counts
    exactly once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(*aggs)
        partial.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    return (df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=available_now).start())


def read_partials(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All partial counts written so far (empty before the first batch)."""
    if not folder_exists(spark, sink_dir):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").parquet(sink_dir)


def start_leaf_outcome_counts(scores: DataFrame, sink_dir: str, checkpoint_dir: str, split: str = "test",
                              available_now: bool = True) -> StreamingQuery:
    """Keep per-(model, score) label counts of arriving usable rows of ``split``."""
    rows = scores.filter(usable_condition() & (F.col("split") == split))
    return start_partial_counts(
        rows, ["model_name", "score"],
        [F.count(F.when(F.col("label") == 0, True)).alias("test_0"),
         F.count(F.when(F.col("label") == 1, True)).alias("test_1")],
        sink_dir, checkpoint_dir, available_now)


def current_leaf_outcomes(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Leaf outcomes from every batch counted so far (rate and share per model)."""
    partials = read_partials(spark, sink_dir, "model_name string, score double, test_0 bigint, test_1 bigint")
    totals = partials.groupBy("model_name", "score").agg(F.sum("test_0").alias("test_0"),
                                                         F.sum("test_1").alias("test_1"))
    counts = totals.withColumn("total_test", F.col("test_0") + F.col("test_1"))
    sums = counts.groupBy("model_name").agg(F.sum("total_test").alias("_sum"))
    return counts.join(sums, ["model_name"]).select(
        "model_name", "score", "test_0", "test_1", "total_test",
        F.try_divide(F.col("test_1").cast("double"), F.col("total_test").cast("double")).alias("test_probability_1"),
        (F.col("total_test").cast("double") / F.col("_sum").cast("double")).alias("test_proportions"))


def start_confusion_counts(scores: DataFrame, sink_dir: str, checkpoint_dir: str, threshold: float = 0.5,
                           split: str = "test", available_now: bool = True) -> StreamingQuery:
    """Keep per-(model, actual, predicted) counts of arriving usable rows of ``split``."""
    rows = scores.filter(usable_condition() & (F.col("split") == split))
    return start_partial_counts(
        rows, ["model_name", F.col("label").alias("actual"),
               (F.col("score") > F.lit(threshold)).cast("int").alias("predicted")],
        [F.count(F.lit(1)).alias("n")], sink_dir, checkpoint_dir, available_now)


def current_confusion(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The confusion matrix of every batch counted so far, zero cells included."""
    partials = read_partials(spark, sink_dir, "model_name string, actual int, predicted int, n bigint")
    return complete_confusion(partials.drop("batch_id"), ["model_name"])


