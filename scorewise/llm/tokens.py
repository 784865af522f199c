"""Token ids of a corpus as ORC files: run-length encoded integers, row indexes, Bloom filters on ids."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm import ship_package

#: Room for remembered ids, and what an entry takes beside its text and ids.
REMEMBERED_BYTES = 40 << 20
ENTRY_BYTES = 200
PIECE_BYTES = 4 << 20
#: A byte-level tokenizer never joins a blank to what stands before it, if a word follows.
UNIT = re.compile(r" (?=\S)")
#: Texts with other blanks are rare. (Written for Arrow, whose \\s knows fewer signs.)
LONE_BLANK = r" (?:[\s\v\x1c-\x1f\x{85}\p{Z}]|\z)"
#: It also ends a token where a word of plain letters ends before an ASCII sign or digit.
WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+(?=[\x00-\x40\x5b-\x60\x7b-\x7f]|\Z)")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class Remembered(dict):
    """A table that computes what it lacks, and keeps it while there is room.

    Frequent keys come early, so what comes after the table is full is rare.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute
        self._room = REMEMBERED_BYTES

    def __missing__(self, key: str) -> bytes:
        value = self._compute(key)
        size = ENTRY_BYTES + len(key) + len(value)
        if size <= self._room:
            self[key] = value
            self._room -= size
        return value


class TokenBytes:
    """Encodes texts with a tokenizers file, remembering the ids of short units.

    The ids are those of the whole text: units end only where such a tokenizer ends a token anyway.
    Memory is bounded, as only so many units are remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._words = Remembered(self._encode_word)
        self._ends = Remembered(self._encode_unit)  # what follows the word in a unit
        self._units = Remembered(lambda unit: self._encode_unit(" " + unit))

    def _encode_word(self, word: str) -> bytes:
        written = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def _encode_unit(self, unit: str) -> bytes:
        word = WORD.match(unit)
        if word is None:
            return array("I", self._tokenizer.encode(unit, add_special_tokens=False).ids).tobytes()
        if word.end() == len(unit):
            return self._encode_word(unit)  # the caller keeps it as a unit
        ids = self._units.get(word[0][1:]) if unit[0] == " " else None
        return (ids or self._words[word[0]]) + self._ends[unit[word.end():]]

    def _encode_text(self, text: str) -> bytes:
        first, *rest = UNIT.split(text)
        return self._encode_unit(first) + b"".join(map(self._units.__getitem__, rest))

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        """32-bit ids of each text, followed by ``end_id``. A unit is looked up once however often it occurs."""
        rows = np.arange(len(texts))
        odd = pc.match_substring_regex(texts, LONE_BLANK)
        pieces = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        edges = pieces.offsets.to_numpy()
        units = pieces.flatten()
        firsts = units.take(pa.array(edges[:-1])).to_pylist()
        units = units.dictionary_encode()
        known = [self._units[unit] for unit in units.dictionary.to_pylist()]
        known += [self._encode_text(text.as_py()) if whole.as_py() else self._encode_unit(first)
                  for text, whole, first in zip(texts, odd, firsts)]
        known.append(np.array([end_id], "<u4").tobytes())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        table = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                         pa.array(np.frombuffer(b"".join(known), "<i4")))
        order = units.indices.to_numpy().copy()
        order[edges[:-1]] = len(units.dictionary) + rows
        ids = table.take(pa.array(np.insert(order, edges[1:], len(known) - 1)))
        ends = ids.offsets.take(pa.array(edges[1:] + rows + 1))
        return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), ids.values)


@lru_cache(1)
def _encoder(path: str) -> TokenBytes:
    """One encoder per Python worker, so that later tasks find the units known."""
    return TokenBytes(path)


def count_tokens(texts: pa.StringArray, path: str) -> pa.Array:
    """Number of ids of each text, without an end sign; null texts are empty."""
    encoder, texts = _encoder(path), texts.fill_null("")
    piece = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // PIECE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    sizes = [np.diff(encoder.encode(texts.slice(a, b - a), 0).offsets.to_numpy()) - 1 for a, b in pairwise(edges) if a < b]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id",
                    text_column: str = "text", end_id: int = 0) -> None:
    """Write the token ids of every text, each followed by ``end_id``, in ascending order of id.

    A file of the tokenizers library is needed that splits text as byte-level tokenizers do. The ORC
    rows are ``doc_id, part, offset, n_tokens, tokens``: ids lie in order within a part and parts are in order,
    and ``offset`` counts the ids of the part before the document. A null text is empty. Null ids come
    first, rows that repeat an id stay side by side, and other columns are not written.
    """
    spark = documents.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, offset = _encoder(SparkFiles.get(name)), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(texts):
                stop = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + PIECE_BYTES, "right")))
                tokens = encoder.encode(texts.slice(begin, stop - begin), end_id)
                edges = tokens.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, stop - begin), pa.array(np.full(len(tokens), part)),
                     pa.array(edges[:-1] + offset), pa.array(np.diff(edges)), tokens],
                    ["doc_id", "part", "offset", "n_tokens", "tokens"])
                offset += int(edges[-1])
                begin = stop

    (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part long, offset long, n_tokens long, tokens array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", 1000).option("orc.stripe.size", 16 << 20).option("compression", "zstd").orc(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start, tokens``, where ``start`` counts the ids of all documents before.

    A filter on ``doc_id`` is pushed down to the stripes' statistics, indexes and Bloom filters.
    """
    stored = spark.read.orc(path)
    sizes = stored.groupBy("part").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("size"))
    parts_before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    earlier = sizes.select("part", F.coalesce(F.sum("size").over(parts_before), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(earlier), "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Number and CRC-32 of each document's ids: ``doc_id, start, n_tokens, ids_crc32``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            edges, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(edges).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "tokens").mapInArrow(
        summarise, "doc_id long, start long, n_tokens long, ids_crc32 long")
