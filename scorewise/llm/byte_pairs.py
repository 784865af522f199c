"""Byte-level BPE over texts of any length: encode in overlapping chunks, decode to the exact bytes.

Ids are stored as little-endian unsigned 32-bit integers in one binary value per document, which
``numpy.frombuffer(ids, "<u4")`` reads back.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewise.llm import ship_package

#: How the rank files split text before merging: English endings, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK = 1 << 16
OVERLAP = 1 << 11
#: The longest fixed ending has three characters, so a split closer to the end of a chunk may still change.
LOOKAHEAD = 3


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairs:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str, split: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._texts = tiktoken.Encoding("texts", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(split)
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token

    def encode(self, text: str) -> bytes:
        """Ids of a text. Long ones go piece by piece, as the library can't split long runs of blanks."""
        if len(text) <= CHUNK + OVERLAP:
            ids = self._texts.encode_ordinary(text)
        else:
            ids = [i for piece in self._split.findall(text) for i in self._pieces.encode_ordinary(piece)]
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _ends(self, text: str) -> Iterator[int]:
        return accumulate(map(len, self._split.findall(text)))

    def seam(self, text: str) -> int | None:
        """Where a chunk hands over to the next one, counted from the start of that next chunk.

        Splitting looks only ahead, so two passes that once split at the same place agree from there on. The
        place must not follow a blank: how a run of blanks is split depends on what comes after it.
        """
        last = len(text) - LOOKAHEAD
        here = {end for end in self._ends(text) if CHUNK <= end <= last}
        return next((end for end in self._ends(text[CHUNK:])
                     if end + CHUNK in here and not text[CHUNK + end - 1].isspace()), None)


@lru_cache(1)
def _coder(path: str, split: str) -> BytePairs:
    """One coder per Python worker."""
    return BytePairs(path, split)


def _long_texts(documents: DataFrame, name: str, split: str) -> DataFrame:
    """Texts longer than a chunk, cut where their chunks agree: ``_row, doc_id, _piece, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                starts = range(0, len(text), CHUNK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(starts), pa.int64()), pa.array([doc_id.as_py()] * len(starts), pa.int64()),
                     pa.array(range(len(starts)), pa.int32()), pa.array([s + CHUNK >= len(text) for s in starts]),
                     pa.array([text[s:s + CHUNK + OVERLAP] for s in starts], pa.string())],
                    ["_row", "doc_id", "_chunk", "_last", "text"])
                row += 1

    def find_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(name), split)
        for batch in batches:
            seams = [None if last.as_py() else coder.seam(text.as_py()) for last, text in zip(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seams, pa.int32())],
                                             [*batch.schema.names, "_seam"])

    schema = "_row long, doc_id long, _chunk int, _last boolean, text string"
    chunks = (documents.mapInArrow(cut, schema).repartition("_row", "_chunk")
              .mapInArrow(find_seams, schema + ", _seam int"))
    in_order = Window.partitionBy("_row").orderBy("_chunk")
    begin = F.coalesce(F.lag("_seam").over(in_order), F.lit(0))
    stop = F.when(F.col("_last"), F.length("text")).otherwise(F.coalesce("_seam", F.lit(0)) + CHUNK)
    piece = F.count("_seam").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # chunks that never agree, as within one endless word, are joined to one piece again
    return (chunks.select("_row", "doc_id", "_chunk", piece.alias("_piece"), begin.alias("_begin"), stop.alias("_stop"), "text")
            .select("_row", "doc_id", "_piece", "_chunk",
                    F.substring("text", F.col("_begin") + 1, F.col("_stop") - F.col("_begin")).alias("text"))
            .groupBy("_row", "doc_id", "_piece").agg(F.expr("listagg(text) WITHIN GROUP (ORDER BY _chunk)").alias("text")))


def encode_texts(documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text",
                 split: str = SPLIT) -> DataFrame:
    """Ids of every text under a rank file, without special tokens: ``doc_id, ids``.

    Texts of more than 65,536 characters are split by many tasks: chunks overlap, a chunk hands over to the next
    where both split the text at the same place, and the pieces between are encoded on their own. The ids are
    those of the whole text. Null and empty texts have no ids, and each repeated row has a row of its own.
    ``documents`` must come from a stored table; other columns are not returned.
    """
    spark = documents.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(name), split)
        for batch in batches:
            ids = [coder.encode(text.as_py() or "") for text in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())],
                                             [*batch.schema.names[:-1], "ids"])

    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > CHUNK, F.lit(False))
    pieces = _long_texts(texts.where(is_long), name, split).repartition("_row", "_piece")
    joined = (pieces.mapInArrow(encode, "_row long, doc_id long, _piece long, ids binary")
              .groupBy("_row", "doc_id").agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY _piece)").alias("ids")))
    return texts.where(~is_long).mapInArrow(encode, "doc_id long, ids binary").unionByName(joined.drop("_row"))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for. Null ids decode to null."""
    spark = encoded.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(name), SPLIT)
        for batch in batches:
            texts = [coder.decode(ids.as_py()) if ids.is_valid else None for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)
