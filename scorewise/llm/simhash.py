"""Group documents whose SimHash fingerprints differ in few bits, missing no pair.

Covering hashing: each table looks at the fingerprint through a structured mask, and the masks are
chosen so that for any few differing bits at least one mask hides them all. Pairs within the
radius therefore always meet in some table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.llm import ship_package
from scorewise.llm.components import connected_components
from scorewise.session import ensure_checkpoint_dir

SEED = 42
SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a text, as an unsigned number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, shingles, SLICE):
        part = words[begin:begin + SLICE + shingle - 1]
        groups = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in groups], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes())


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id, row, fingerprint`` (a signed long of the same bits) of every document; see ``row_key``."""
    ship_package(documents.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(2).cast(pa.binary())
            prints = np.fromiter((fingerprint(x.as_py() or b"", shingle) for x in text), np.uint64, len(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["id", "row", "fingerprint"])

    return (documents.select(F.col(id_column).cast("long").alias("id"), row_key(id_column, text_column).alias("row"),
                             F.col(text_column).cast("string"))
            .mapInArrow(compute, "id long, row long, fingerprint long"))


def row_key(id_column: str, text_column: str) -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string"))


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits such that any ``radius`` bits are all hidden by at least one of them.

    Bit i carries a nonzero vector of radius + 1 bits. The mask of a vector v hides the bits whose
    vectors are orthogonal to v, and some v is orthogonal to any ``radius`` vectors. Two rounds with
    different vectors are combined, which leaves few hidden bits and so small groups.
    """
    vectors = (1 << radius + 1) - 1
    first = [i % vectors + 1 for i in range(64)]
    second = [(i // vectors + i // vectors ** 2) % vectors + 1 for i in range(64)]
    hidden = [[sum(1 << i for i in range(64) if (carried[i] & v).bit_count() % 2 == 0) for v in range(1, vectors + 1)]
              for carried in (first, second)]
    return sorted({~(a & b) & (1 << 64) - 1 for a in hidden[0] for b in hidden[1]})


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of one group within the radius; ``group`` is in order."""
    left, right, at = [], [], np.arange(len(values))
    step = 1
    while len(at := at[at + step < len(values)]) and len(at := at[group[at] == group[at + step]]):
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= radius]
        left.append(near)
        right.append(near + step)
        step += 1
    none = np.zeros(0, np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def spanning_links(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the given pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
        root = root[root]
        if (root == before).all():
            return root


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``radius`` bits of each other."""
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks)])
    keyed = (prints.select("fingerprint", F.explode(tables).alias("t"))
             .select(F.xxhash64("t.table", F.col("fingerprint").bitwiseAND(F.col("t.mask"))).alias("key"), "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.append(keys, batch.column(0).to_numpy())
                values = np.append(values, batch.column(1).to_numpy())
            done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            left, right = near_pairs(values[:done], keys[:done], radius)
            root = spanning_links(done, left, right)
            linked = np.flatnonzero(root != np.arange(done))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], ["a", "b"])
            keys, values = keys[done:], values[done:]

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def grouped_fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int, radius: int) -> DataFrame:
    """``id, row, fingerprint`` of every document and ``first``, the smallest id (nulls last) and row of its group."""
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, id_column, text_column, shingle).checkpoint()
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    distinct = prints.groupBy("fingerprint").agg(F.min(place).alias("first")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = rooted.join(least, "root").select(F.col("fingerprint").alias("of"), F.col("least").alias("first"))
    return prints.join(groups, F.col("fingerprint") == F.col("of")).drop("of")


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                   radius: int = 2) -> DataFrame:
    """Fingerprint and group of every document: ``id_column, fingerprint, component_id``.

    Texts are compared in lower case (A to Z) by shingles of ``shingle`` words, repeats included; a
    shorter text is one shingle and a text without words has fingerprint zero. Fingerprints that
    differ in at most ``radius`` bits are linked, and ``component_id`` is the smallest id reachable
    over links. ``fingerprint`` has 16 lower-case hex digits. Null ids belong to groups but name one
    only if it has no other id. Repeated rows stay.
    """
    groups = grouped_fingerprints(documents, id_column, text_column, shingle, radius)
    return groups.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("first.id").alias("component_id"))


def keep_one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                       radius: int = 2) -> DataFrame:
    """One document of each group of ``simhash_groups``, with its columns: that with the smallest id.

    Null ids come last. Rows that repeat an id with another text are judged by their own text, and of rows that
    repeat both, one stays.
    """
    groups = grouped_fingerprints(documents, id_column, text_column, shingle, radius)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("row") == F.col("first.row"))

    def rows_in(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("id").alias("_key_id"), F.col("row").alias("_key_row"))
        same = (row_key(id_column, text_column) == F.col("_key_row")) & F.col(id_column).cast("long").eqNullSafe(F.col("_key_id"))
        return documents.join(keys, same, how)

    repeated = groups.where(stays).groupBy("id", "row").count().where("count > 1").checkpoint()
    if repeated.isEmpty():
        return rows_in(groups.where(~stays), "left_anti")
    gone = groups.where(~stays).select("id", "row").unionByName(repeated.select("id", "row"))
    return rows_in(gone, "left_anti").unionByName(rows_in(repeated, "left_semi").dropDuplicates([id_column, text_column]))
