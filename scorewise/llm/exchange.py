"""Find repeated strings across a corpus without gathering any document or hot string in one task.

Documents are cut into strings by a caller's function. Each block of documents sends every distinct
string once, packed with the others of its bucket, so a string that a third of all documents hold
costs one entry per block. A bucket judges its strings and answers each block, and the block, which
kept the list of places where its strings occur, turns the answers into spans of its documents.

The documents must come from a stored table (or a checkpoint), so that a task that runs again cuts
the same blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm import ship_package
from scorewise.llm.slices import union_spans

BLOCK_BYTES = 12 << 20
BUCKET_BYTES = 4 << 20
ALWAYS = np.iinfo(np.int64).min
LAST_ID = np.iinfo(np.int64).max
KEYS = ["_id", "_row"]


@dataclass
class Strings:
    """Strings cut from a block: the document each lies in, its first unit there, and its bucket."""

    document: np.ndarray
    start: np.ndarray
    bucket: np.ndarray
    text: list[bytes]


@dataclass
class Packed:
    """Distinct strings of one block in one bucket, with the first place and number of each."""

    ordinal: np.ndarray
    count: np.ndarray
    first_id: np.ndarray
    first_start: np.ndarray
    several: np.ndarray
    strings: object


@dataclass
class Verdict:
    """Units [start, stop) of a string that go wherever the string lies after the keeper's place."""

    ordinal: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    keeper_id: np.ndarray
    keeper_start: np.ndarray


def dump(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value, 5), 3)


def load(body: bytes) -> object:
    return pickle.loads(zstandard.decompress(body))


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id, text and a key that also tells apart rows that repeat an id with another text."""
    ship_package(documents.sparkSession)
    return documents.select(F.col(id_column).cast("long").alias("_id"),
                            F.xxhash64(F.col(id_column), F.col(text_column)).alias("_row"),
                            F.col(text_column).cast("string").alias("_text"))


def _pack_block(block: int, ids: np.ndarray, rows: np.ndarray, found: Strings,
                pack: Callable[[list[bytes]], tuple[np.ndarray, object]]) -> Iterator[tuple[int, int, bytes]]:
    numbers: dict[bytes, int] = {}
    ordinal = np.fromiter((numbers.setdefault(s, len(numbers)) for s in found.text), np.int64, len(found.text))
    yield -1 - block, block, dump((ids, rows, ordinal.astype(np.int32), found.document.astype(np.int32),
                                   found.start.astype(np.int32)))
    distinct = list(numbers)
    owner = ids[found.document]
    order = np.lexsort((found.start, owner, ordinal))
    heads = np.searchsorted(ordinal[order], np.arange(len(distinct) + 1))
    first, last = order[heads[:-1]], order[heads[1:] - 1]
    bucket = found.bucket[first]
    by_bucket = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[by_bucket])) + 1
    for members in np.split(by_bucket, edges):
        if not len(members):
            continue
        arrangement, strings = pack([distinct[i] for i in members.tolist()])
        members = members[arrangement]
        yield int(bucket[members[0]]), block, dump(Packed(
            members, np.diff(heads)[members], owner[first[members]], found.start[first[members]],
            owner[first[members]] != owner[last[members]], strings))


def as_sent(strings: list[bytes]) -> tuple[np.ndarray, object]:
    """Pack strings in the order given."""
    return np.arange(len(strings)), strings


def repeated_spans(documents: DataFrame, cut: Callable[[list[bytes]], Strings],
                   judge: Callable[[list[Packed]], list[Verdict]],
                   pack: Callable[[list[bytes]], tuple[np.ndarray, object]] = as_sent) -> DataFrame:
    """Spans to remove from each document of a ``keyed`` table: ``_id, _row, starts, stops``.

    Only documents that lose something have a row. ``cut`` numbers buckets from 0 upwards.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            text = batch.column(2).cast(pa.binary())
            ids = batch.column(0).fill_null(LAST_ID).to_numpy(zero_copy_only=False)
            rows = batch.column(1).to_numpy(zero_copy_only=False)
            sizes = np.cumsum(pc.binary_length(text).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(text):
                floor = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, floor + BLOCK_BYTES, "right")))
                found = cut([x or b"" for x in text.slice(begin, end - begin).to_pylist()])
                if found.text:
                    for out in _pack_block(block, ids[begin:end], rows[begin:end], found, pack):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([out[0]], pa.int64()), pa.array([out[1]], pa.int64()),
                             pa.array([out[2]], pa.binary())], ["bucket", "block", "body"])
                block += 1
                begin = end

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        if sent["bucket"].iloc[0] < 0:
            return sent[["block", "bucket", "body"]]
        replies = judge([load(x) for x in sent["body"]])
        kept = [(block, 0, dump(reply)) for block, reply in zip(sent["block"], replies) if len(reply.ordinal)]
        return pd.DataFrame(kept, columns=["block", "bucket", "body"])

    def resolve(received: pd.DataFrame) -> pd.DataFrame:
        places = received["bucket"] < 0
        replies = [load(x) for x in received["body"][~places]]
        if not replies:
            return pd.DataFrame({name: pd.Series(dtype=object) for name in ("_id", "_row", "starts", "stops")})
        ids, rows, ordinal, document, begin = load(received["body"][places].iloc[0])
        order = np.argsort(ordinal, kind="stable")
        heads = np.searchsorted(ordinal[order], np.arange(int(ordinal.max()) + 2))
        owners, starts, stops = [], [], []
        for reply in replies:
            times = heads[reply.ordinal + 1] - heads[reply.ordinal]
            which = np.repeat(np.arange(len(times)), times)
            place = order[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
                          + np.repeat(heads[reply.ordinal], times)]
            owner, at = ids[document[place]], begin[place]
            goes = (reply.keeper_id[which] < owner) | ((reply.keeper_id[which] == owner)
                                                       & (reply.keeper_start[which] < at))
            which, place, at = which[goes], place[goes], at[goes].astype(np.int64)
            owners.append(document[place].astype(np.int64))
            starts.append(at + reply.start[which])
            stops.append(at + reply.stop[which])
        who, left, right = union_spans(*map(np.concatenate, (owners, starts, stops)))
        edges = np.flatnonzero(np.diff(who)) + 1
        heads = who[np.concatenate(([0], edges))] if len(who) else who
        return pd.DataFrame({"_id": pd.array([None if i == LAST_ID else i for i in ids[heads].tolist()], "Int64"),
                             "_row": rows[heads],
                             "starts": pd.Series(np.split(left, edges) if len(who) else [], dtype=object),
                             "stops": pd.Series(np.split(right, edges) if len(who) else [], dtype=object)})

    return (documents.mapInArrow(send, "bucket long, block long, body binary")
            .groupBy("bucket").applyInPandas(answer, "block long, bucket long, body binary")
            .groupBy("block").applyInPandas(resolve, "_id long, _row long, starts array<long>, stops array<long>"))


def with_spans(documents: DataFrame, spans: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents with their ``starts`` and ``stops``; null where nothing goes. Repeated rows keep one row each."""
    spans = (spans.groupBy("_id", "_row").agg(F.first("starts").alias("_starts"), F.first("stops").alias("_stops"))
             .withColumnsRenamed({"_id": "_span_id", "_row": "_span_row"}))
    key = F.xxhash64(documents[id_column], documents[text_column])
    return documents.join(spans, (key == spans["_span_row"])
                          & documents[id_column].cast("long").eqNullSafe(spans["_span_id"]), "left").drop(
        "_span_id", "_span_row")


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Number of documents and bytes of text."""
    row = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()
    return row[0], row[1]


def frequent_grams(documents: DataFrame, size: int, grams: Callable[[list[bytes]], np.ndarray],
                   sample: int = 4096, least_share: float = 0.0025, bits: int = 20) -> np.ndarray:
    """Table of gram hashes that are common in the corpus, indexed by their low bits.

    Learned from about ``sample`` documents. It only evens out the buckets: any table gives the
    same spans. At most 2^(bits-3) grams are collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, times = np.unique(grams([x or b"" for x in batch.column(0).cast(pa.binary()).to_pylist()]),
                                     return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value[times > 1].view(np.int64)),
                                              pa.array(times[times > 1])], ["gram", "times"])

    rows = (documents.select("_text").sample(min(1.0, sample / max(size, 1)), 11).repartition(8)
            .mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
            .where(F.col("times") >= max(4, least_share * min(sample, size)))
            .orderBy(F.desc("times"), "gram").limit(1 << (bits - 3)).select("gram").toPandas())
    table = np.zeros(1 << bits, np.uint8)
    table[rows["gram"].to_numpy(np.int64).view(np.uint64) & np.uint64(len(table) - 1)] = 1
    return table
