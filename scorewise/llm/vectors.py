"""Group vectors of high cosine by an epsilon grid order join.

Unit vectors are laid on a grid over their leading principal dimensions, with cells as wide as the
largest distance that still counts as near, and put in the order of their cells. Intervals of that
sequence are joined recursively: two intervals whose boxes lie farther apart than that distance cannot
hold a near pair and are skipped. Pairs are never written out. Each join of two intervals returns how
many near vectors every vector has in it, and just enough links to keep connected vectors connected.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm import ship_package
from scorewise.llm.components import connected_components
from scorewise.session import ensure_checkpoint_dir

GRID_DIMENSIONS = 8
INTERVAL_ROWS = 4096
LEAF_ROWS = 512
SAMPLE_ROWS = 20_000
MOST_STRETCHES = 256


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def order_keys(places: np.ndarray, width: float, ids: np.ndarray) -> list[bytes]:
    """Sort keys of the grid order; the id parts vectors of one cell."""
    cells = np.floor((places + 1.0) / width).astype(np.uint8)
    return [a + b for a, b in zip(map(bytes, cells), [int(i).to_bytes(8, "big", signed=True) for i in ids])]


def boxes_apart(low: np.ndarray, high: np.ndarray, others_low: np.ndarray, others_high: np.ndarray) -> np.ndarray:
    """Smallest distance between boxes."""
    return np.sqrt((np.maximum(0, np.maximum(others_low - high, low - others_high)) ** 2).sum(-1))


def near_intervals(low: np.ndarray, high: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """All pairs of intervals, each with itself too, whose boxes lie within reach; halves are pruned together."""
    pairs = []
    waiting = [(0, len(low), 0, len(low))] if len(low) else []
    while waiting:
        a, b, c, d = waiting.pop()
        if boxes_apart(low[a:b].min(0), high[a:b].max(0), low[c:d].min(0), high[c:d].max(0)) > reach:
            continue
        if b - a == 1 and d - c == 1:
            pairs.append((a, c))
        elif (a, b) == (c, d):
            m = (a + b) // 2
            waiting += [(a, m, a, m), (a, m, m, b), (m, b, m, b)]
        elif b - a >= d - c:
            waiting += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            waiting += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]
    return pairs


def interval_tasks(spark: SparkSession, low: np.ndarray, high: np.ndarray, reach: float) -> DataFrame:
    """Every pair of intervals within reach, as one row for each of its sides: ``task, place, side``.

    The driver pairs at most ``MOST_STRETCHES`` stretches of the sequence; tasks look at the intervals in them.
    """
    width = max(1, -(-len(low) // MOST_STRETCHES))
    starts = np.arange(0, len(low), width)
    stretches = near_intervals(np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), reach)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for i in range(a * width, min((a + 1) * width, len(low))):
                    others = slice(i if a == b else b * width, (b + 1) * width)
                    j = others.start + np.flatnonzero(boxes_apart(low[i], high[i], low[others], high[others]) <= reach)
                    task, whole = i * len(low) + j, j[j != i]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(x)) for x in ((task, task[j != i]), (np.full(len(j), i), whole),
                                                               (np.zeros(len(j), np.int64), np.ones(len(whole), np.int64)))],
                        ["task", "place", "side"])

    return spark.createDataFrame(pd.DataFrame(stretches, columns=["a", "b"]), "a long, b long").mapInArrow(
        expand, "task long, place long, side long")


class Interval:
    """Vectors of a stretch of the sequence with their places on the grid."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, places: np.ndarray):
        self.ids, self.copies, self.vectors, self.places = ids, copies, vectors, places
        self.near = np.zeros(len(ids), np.int64)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(self.ids), LEAF_ROWS)
        return np.minimum.reduceat(self.places, starts), np.maximum.reduceat(self.places, starts)


def join_leaves(a: Interval, b: Interval, i: int, j: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count near vectors between two leaves and return links that connect them."""
    left, right = slice(i, i + LEAF_ROWS), slice(j, j + LEAF_ROWS)
    near = a.vectors[left] @ b.vectors[right].T >= least
    same = a is b and i == j
    if same:
        np.fill_diagonal(near, False)
    if not near.any():
        return
    a.near[left] += near @ b.copies[right]
    if not same:
        b.near[right] += a.copies[left] @ near
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near = near[np.ix_(rows, columns)]
    row_ids, column_ids = a.ids[left][rows], b.ids[right][columns]
    row_root, column_root = row_ids.copy(), column_ids.copy()
    highest = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(row_root, np.where(near, column_root, highest).min(1))
        new_columns = np.minimum(column_root, np.where(near, new_rows[:, None], highest).min(0))
        if (new_rows == row_root).all() and (new_columns == column_root).all():
            break
        row_root, column_root = new_rows, new_columns
    yield row_ids, row_root
    yield column_ids, column_root


def groups_of_length(sound: DataFrame, size: int, least: float) -> DataFrame:
    """Links and component of every distinct vector: ``of_vector, n_links, component_id``; all have ``size`` components."""
    spark = sound.sparkSession
    distinct = sound.groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    # different vectors may share an id, so each gets a key; keys rise with ids, and the smallest key leads to the smallest id
    distinct = (distinct.repartitionByRange("first_id").sortWithinPartitions("first_id")
                .select("vector", F.monotonically_increasing_id().alias("key"), "copies", "first_id").checkpoint())
    count = distinct.count()
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9

    sample = distinct.select("key", "vector").sample(min(1.0, SAMPLE_ROWS / max(count, 1)), 5).limit(2 * SAMPLE_ROWS).toPandas()
    learned = unit_rows(np.stack(sample["vector"])) if len(sample) else np.zeros((0, size))
    axes = np.linalg.eigh(learned.T @ learned)[1][:, ::-1][:, :GRID_DIMENSIONS]
    keys = sorted(order_keys(learned @ axes, reach, sample["key"].to_numpy()))
    intervals = min(len(keys), -(-count // INTERVAL_ROWS))
    bounds = [keys[i * len(keys) // intervals] for i in range(1, intervals)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, copies = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            units = unit_rows(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
            places = units @ axes
            ordered = order_keys(places, reach, ids)
            interval = np.array([bisect_right(bounds, key) for key in ordered])
            for number in np.unique(interval):
                members = np.flatnonzero(interval == number)
                body = [np.ascontiguousarray(x[members]).tobytes() for x in (ids, copies, units)]
                box = np.concatenate((places[members].min(0), places[members].max(0)))
                yield pa.RecordBatch.from_arrays([pa.array([int(number)], pa.int64()), *(pa.array([x], pa.binary()) for x in body),
                                                  pa.array([box.tolist()], pa.list_(pa.float64()))],
                                                 ["interval", "ids", "copies", "units", "box"])

    pieces = distinct.drop("first_id").mapInArrow(pack, "interval long, ids binary, copies binary, units binary, box array<double>").checkpoint()
    wide = axes.shape[1]
    boxes = pieces.groupBy("interval").agg(*[F.min(F.col("box")[i]) for i in range(wide)],
                                           *[F.max(F.col("box")[i + wide]) for i in range(wide)]).orderBy("interval").toPandas().to_numpy()
    numbers = spark.createDataFrame(pd.DataFrame({"at": np.arange(len(boxes)), "of": boxes[:, 0].astype(np.int64)}), "at long, of long")
    tasks = interval_tasks(spark, boxes[:, 1:1 + wide], boxes[:, 1 + wide:], reach).join(numbers, F.col("place") == F.col("at"))

    def join(sent: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for _, part in sent.groupby("side"):
            ids, copies = (np.concatenate([np.frombuffer(x, np.int64) for x in part[name]]) for name in ("ids", "copies"))
            units = np.concatenate([np.frombuffer(x).reshape(-1, size) for x in part["units"]])
            places = units @ axes
            order = np.argsort(np.array(order_keys(places, reach, ids), dtype=object))
            sides.append(Interval(ids[order], copies[order], units[order], places[order]))
        a, b = sides[0], sides[-1]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        (a_low, a_high), (b_low, b_high) = a.boxes(), b.boxes()
        for i in range(len(a_low)):
            for j in np.flatnonzero(boxes_apart(a_low[i], a_high[i], b_low, b_high) <= reach).tolist():
                if a is not b or i <= j:
                    found += join_leaves(a, b, i * LEAF_ROWS, j * LEAF_ROWS, least)
        links = np.unique(np.stack([np.concatenate(x) for x in zip(*found)], 1), axis=0)
        links = links[links[:, 0] != links[:, 1]]
        near = [(side.ids[side.near > 0], side.near[side.near > 0]) for side in ([a] if a is b else [a, b])]
        return pd.concat([pd.DataFrame({"a": links[:, 0], "b": links[:, 1], "near": 0}),
                          *[pd.DataFrame({"a": ids, "b": ids, "near": times}) for ids, times in near]])

    joined = (pieces.join(tasks.select("task", "of", "side"), F.col("interval") == F.col("of"))
              .groupBy("task").applyInPandas(join, "a long, b long, near long").checkpoint())
    near = joined.groupBy(F.col("a").alias("near_key")).agg(F.sum("near").alias("near"))
    smallest = distinct.select(F.col("key").alias("root"), F.col("first_id").alias("smallest_id"))
    roots = connected_components(joined.where("a != b").select("a", "b")).join(smallest, "root").drop("root")
    return (distinct.join(near, F.col("key") == F.col("near_key"), "left").join(roots, F.col("key") == F.col("node"), "left")
            .select(F.col("vector").alias("of_vector"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("smallest_id", "first_id").alias("component_id")))


def near_vector_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       least: float = 0.9) -> DataFrame:
    """Near vectors of every vector: ``id_column, n_links, component_id, kept``.

    Two vectors are linked if their cosine is at least ``least`` (above 0), in double precision. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id reachable over links and
    ``kept`` tells whether that is the vector's own. Null and zero vectors and vectors with null or
    non-finite components are linked with nothing, and others only with vectors of as many components. Rows that repeat an
    id are vectors of their own that share it. The principal dimensions and the bounds of the intervals come
    from a sample; they do not change the result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    sizes = sorted(r["size"] for r in sound.select(F.size("vector").alias("size")).distinct().collect())
    if not sizes:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sound = sound.where(F.col("id").isNotNull())
    groups = reduce(DataFrame.union, [groups_of_length(sound.where(F.size("vector") == size), size, least) for size in sizes])
    return (rows.join(groups, (F.col("vector") == F.col("of_vector")) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept")))
