"""Remove blocks of lines that stand elsewhere, wherever they begin and whatever surrounds them.

A window over the hashes of two neighbouring lines rolls through each text, and a chunk ends where the window changes
the line with the smallest hash. The lines alone decide that, so a block that stands elsewhere is cut into the same
chunks, whatever was inserted before it. Chunks overlap by a line: each pair of neighbouring lines lies in one, together
with all equal pairs of the corpus, whose bytes are compared there. A repeated block is a chain of repeated pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm import exchange
from scorewise.llm.exchange import Packed, Strings, Verdict
from scorewise.llm.slices import POSITION_BITS, minimiser_runs

LINES_AT_ONCE = (1 << POSITION_BITS) - 2


def line_hashes(lines: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))


def cut_chunks(buckets: int, frequent: np.ndarray | None):
    """Cutter of chunks of two or three lines. Lines that are ``frequent`` hold a chunk together only if both are."""

    def cut(texts: list[bytes]) -> Strings:
        parts = [text.split(b"\n") for text in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        lines = [line for part in parts for line in part]
        owner, hashes = np.repeat(np.arange(len(parts)), sizes), line_hashes(lines)
        found = [np.zeros((3, 0), np.int64)]
        for begin in range(0, len(lines), LINES_AT_ONCE):
            some = slice(begin, begin + LINES_AT_ONCE + 1)
            found.append(np.stack(minimiser_runs(hashes[some], owner[some][:-1] == owner[some][1:], 2, frequent)) + begin)
        first, last, anchor = np.concatenate(found, axis=1)
        return Strings(owner[first], first - (np.cumsum(sizes) - sizes)[owner[first]],
                       (hashes[anchor] % np.uint64(buckets)).astype(np.int64),
                       [b"\n".join(lines[a:b + 2]) for a, b in zip(first.tolist(), last.tolist())])

    return cut


def judge_pairs(rows: list[Packed]) -> list[Verdict]:
    """Equal pairs of lines keep only the first by id and line."""
    keeper: dict[tuple[bytes, bytes], tuple[int, int]] = {}
    total: dict[tuple[bytes, bytes], int] = {}
    held = [[(o, i, pair, times, owner, line + i) for o, chunk, times, owner, line in zip(
        row.ordinal.tolist(), row.strings, row.count.tolist(), row.first_id.tolist(), row.first_start.tolist())
        for i, pair in enumerate(pairwise(chunk.split(b"\n")))] for row in rows]
    for pairs in held:
        for _, _, pair, times, *place in pairs:
            keeper[pair] = min(keeper.get(pair, tuple(place)), tuple(place))
            total[pair] = total.get(pair, 0) + times
    out = []
    for pairs in held:
        repeated = [(o, i, *keeper[pair]) for o, i, pair, *_ in pairs if total[pair] > 1]
        ordinal, start, first, line = np.array(repeated, np.int64).reshape(-1, 4).T
        out.append(Verdict(ordinal, start, start + 2, first, line - start))  # places are those of chunks
    return out


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without the blocks of two or more lines that an earlier place in the corpus holds.

    Lines end at ``\\n``. The place with the smallest id, then the smallest line number, keeps its block. Places
    may overlap, so of one line many times in a row a single one stays. Every line that goes has an equal one that
    stays. Adds ``n_lines``, ``n_removed`` (lines) and ``kept_text``, replacing columns of those names. A null text
    counts as one empty line, null ids come last, and rows that repeat an id keep the blocks they share. The
    table must be stored or checkpointed.
    """
    texts = exchange.keyed(documents, id_column, text_column)
    count, size = exchange.corpus_size(texts)
    frequent = exchange.frequent_grams(texts, count, lambda sample: line_hashes([x for text in sample for x in text.split(b"\n")]))
    spans = exchange.repeated_spans(texts, cut_chunks(max(1, 2 * size // exchange.BUCKET_BYTES), frequent), judge_pairs)
    names = [c for c in documents.columns if c not in ("n_lines", "n_removed", "kept_text")]
    joined = exchange.with_spans(documents.select(names), spans, id_column, text_column)
    where = {name: i for i, name in enumerate(joined.columns)}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, starts, stops in zip(batch.column(where[text_column]).to_pylist(),
                                           batch.column(where["_starts"]).to_pylist(),
                                           batch.column(where["_stops"]).to_pylist()):
                lines = str(text or "").split("\n")
                totals.append(len(lines))
                for a, b in zip(reversed(starts or []), reversed(stops or [])):
                    del lines[a:b]
                removed.append(totals[-1] - len(lines))
                kept.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column(where[name]) for name in names]
                + [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [*names, "n_lines", "n_removed", "kept_text"])

    schema = joined.select(*names, F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed"),
                           F.lit("").alias("kept_text")).schema
    return joined.mapInArrow(keep, schema)
