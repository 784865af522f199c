"""Ranked lexical search with an index whose documents are grouped by length.

What a term adds to a document's score depends only on how often it occurs there and on the document's length
normaliser. Documents of one normaliser form a stratum: an impact is computed once per stratum and frequency, and the
best impacts of a stratum bound the scores of all its documents, so strata that can't reach the best ones are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from scorewise.llm import ship_package

BLOCK_BYTES = 8 << 20
#: Search items are sent to all tasks; more text than this is searched in several passes.
PASS_BYTES = 8 << 20
LAST_ID = np.iinfo(np.int64).max
#: ASCII letters and digits and all other characters make up terms, the rest parts them. A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
INDEX = "block long, term string, documents array<int>, frequencies array<int>, doc_ids array<long>"


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order, repeats included."""
    return [term.decode() for term in (text or "").encode().translate(TERM_BYTES).split()]


def _lists(heads: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(heads, pa.int32()), pa.array(values))


def _index_block(block: int, ids: np.ndarray, texts: pa.StringArray) -> Iterator[pa.RecordBatch]:
    """Postings of some documents, which are numbered by length. The null term stands for all terms of a document."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = texts.buffers()[2].slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes() if bounds[-1] > bounds[0] else b""
    cleaned = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(letters.translate(TERM_BYTES)))
    words = pc.split_pattern(cleaned, " ")
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    words = words.flatten().dictionary_encode()
    code = words.indices.to_numpy()
    gap = words.dictionary.index("").as_py()
    owner, code = owner[code != gap], code[code != gap]
    length = np.bincount(owner, minlength=len(texts))
    order = np.argsort(length, kind="stable")
    order = order[length[order] > 0]
    if not len(order):
        return
    number = np.zeros(len(texts), np.int64)
    number[order] = np.arange(len(order))
    posting, times = np.unique(code * np.int64(len(order)) + number[owner], return_counts=True)
    term, document = np.divmod(posting, len(order))
    heads = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))
    names = INDEX.replace(",", "").split()[::2]
    yield pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int64()), pa.array([None], pa.string()), _lists([0, len(order)], np.arange(len(order), dtype=np.int32)),
         _lists([0, len(order)], length[order].astype(np.int32)), _lists([0, len(order)], ids[order])], names)
    ends = np.append(heads, len(term))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(heads), block)), words.dictionary.take(pa.array(term[heads])), _lists(ends, document.astype(np.int32)),
         _lists(ends, times.astype(np.int32)), pa.nulls(len(heads), pa.list_(pa.int64()))], names)


def write_index(documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write an index of whole texts as Parquet: one row per term and block of about 8 MB of documents.

    Texts without terms, null ones included, are not in it. Repeated rows are documents of their own. ``documents``
    must come from a stored table.
    """
    ship_package(documents.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            ids = batch.column(0).fill_null(LAST_ID).to_numpy(zero_copy_only=False)
            texts = batch.column(1).fill_null("")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(texts):
                end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + BLOCK_BYTES, "right")))
                yield from _index_block(block, ids[begin:end], texts.slice(begin, end - begin))
                block, begin = block + 1, end

    (documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(index, INDEX)
     .write.parquet(path))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Block:
    """The postings of a block that a search needs, in cells of one term and one stratum."""

    def __init__(self, rows: pd.DataFrame, documents: int, terms: int):
        whole = rows["term"].isna()
        self.doc_ids = np.asarray(rows["doc_ids"][whole].iloc[0])
        length, group = np.unique(np.asarray(rows["frequencies"][whole].iloc[0]), return_inverse=True)
        norms = np.array([25 + 75 * n * documents // terms for n in length.tolist()])
        norm, of_length = np.unique(norms, return_inverse=True)
        stratum_of = of_length[group]
        self.strata = len(norm)
        rows = rows[~whole]
        self.numbers = {term: i for i, term in enumerate(rows["term"])}
        sizes = rows["documents"].map(len).to_numpy(np.int64)
        empty = np.zeros(0, np.int32)
        self.document = np.concatenate([empty, *rows["documents"]])
        times = np.concatenate([empty, *rows["frequencies"]]).astype(np.int64)
        term, stratum = np.repeat(np.arange(len(rows)), sizes), stratum_of[self.document]
        kinds, kind = np.unique(times * self.strata + stratum, return_inverse=True)
        often, where = np.divmod(kinds, self.strata)
        self.impact = (1_000_000_000 * often // (1000 * often + 8 * norm[where]))[kind]
        cell = term * self.strata + stratum
        self.start = np.flatnonzero(np.diff(cell, prepend=-1))
        self.size = np.diff(np.append(self.start, len(cell)))
        self.stratum = stratum[self.start]
        self.best = np.maximum.reduceat(self.impact, self.start) if len(cell) else self.impact
        self.cells = np.searchsorted(term[self.start], np.arange(len(rows) + 1))

    def top(self, query: Iterable[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for some weighted terms, with their scores; equal scores by id."""
        known = [(self.numbers[term], weight) for term, weight in query if term in self.numbers]
        number, weight = np.array(known, np.int64).reshape(-1, 2).T
        size = self.cells[number + 1] - self.cells[number]
        cell, weight = _ranges(self.cells[number], size), np.repeat(weight, size)
        bound = np.zeros(self.strata, np.int64)
        np.add.at(bound, self.stratum[cell], weight * self.best[cell])
        order = np.argsort(-bound)
        order = order[bound[order] > 0]
        score = np.zeros(len(self.doc_ids), np.int64)
        found, least, step = np.zeros(0, np.int64), 0, 4
        while len(order) and bound[order[0]] >= least:
            visit = np.zeros(self.strata, bool)
            visit[order[:step]] = bound[order[:step]] >= least
            now = visit[self.stratum[cell]]
            posting = _ranges(self.start[cell[now]], self.size[cell[now]])
            document = self.document[posting]
            np.add.at(score, document, np.repeat(weight[now], self.size[cell[now]]) * self.impact[posting])
            found = np.concatenate((found, np.unique(document)))
            found = found[score[found] > 0]
            found = found[np.lexsort((self.doc_ids[found], -score[found]))[:k]]
            least = score[found[-1]] if len(found) == k else 0
            order, step = order[step:], 2 * step
        return self.doc_ids[found], score[found]


def _passes(items: DataFrame) -> Iterator[list[Row]]:
    """Search items in lists of a bounded size."""
    some, size = [], 0
    for item in items.toLocalIterator():
        some.append(item)
        size += len(item[1])
        if size > PASS_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def _search(index: DataFrame, items: list[Row], schema: str, k: int) -> DataFrame:
    spark = index.sparkSession
    queries = [Counter(terms_of(item[1])) for item in items]
    wanted = spark.createDataFrame([(term,) for term in set().union(*queries)], "wanted string")
    needed = index.join(F.broadcast(wanted), F.col("term") == F.col("wanted"), "left").where("term is null or wanted is not null")
    counts = {row.term: row for row in needed.groupBy("term").agg(
        F.sum(F.size("documents")).alias("documents"),
        F.sum(F.aggregate("frequencies", F.lit(0).cast("long"), lambda total, n: total + n)).alias("terms")).collect()}
    if None not in counts:
        return spark.createDataFrame([], schema)
    documents, terms = counts[None].documents, counts[None].terms
    weight = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * row.documents + 1)))
              for term, row in counts.items() if term is not None}
    weighted = [[(term, times * weight[term]) for term, times in query.items() if weight.get(term)] for query in queries]

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, documents, terms)
        found = [block.top(query, k) for query in weighted]
        return pd.DataFrame({"_item": np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found]),
                             "doc_id": np.concatenate([ids for ids, _ in found]),
                             "score": np.concatenate([scores for _, scores in found])})

    ranked = (needed.drop("wanted").groupBy("block").applyInPandas(best, "_item long, doc_id long, score long")
              .withColumn("rank", F.row_number().over(Window.partitionBy("_item").orderBy(F.desc("score"), "doc_id")))
              .where(F.col("rank") <= k))
    names = spark.createDataFrame([(number, item[0]) for number, item in enumerate(items)], f"_number long, {schema.split(',')[0]}")
    return ranked.join(F.broadcast(names), F.col("_item") == F.col("_number")).select(
        names.columns[1], "rank", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id"), "score")


def search(index: DataFrame, items: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The k best documents of an index for each item: ``<id_column>, rank, doc_id, score``.

    Each block ranks its documents for all items, and the best of all blocks are merged. Scores are whole numbers, so
    the ranking is the same however the documents are spread; equal scores rank by ascending id, null ids last. Items
    without terms that documents hold have no rows. Repeated items count once, and items that share an id but not the
    text are ranked each on its own.
    """
    ship_package(index.sparkSession)
    items = items.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).distinct()
    schema = f"`{id_column}` {items.schema[0].dataType.simpleString()}, rank int, doc_id long, score long"
    found = index.sparkSession.createDataFrame([], schema)
    for some in _passes(items):
        found = found.unionByName(_search(index, some, schema, k))
    return found
