"""Remove word windows that an earlier document already holds, by super-k-mer partitioning.

Consecutive windows that share a minimiser travel as one packed string of words to the bucket of
that minimiser. All equal windows have the same minimiser, so each bucket can sort and compare its
windows exactly without seeing the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm import exchange
from scorewise.llm.exchange import Packed, Strings, Verdict
from scorewise.llm.slices import SliceHasher, first_equal_slice, join_equal_runs, minimiser_runs, runs_of, spread

GRAM_WORDS = 4
PIECE_BYTES = 2 << 20


def _word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of single-spaced text."""
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    return np.concatenate(([0], gaps + 1)), np.append(gaps, len(data))


def _pieces(texts: list[bytes], overlap: int) -> Iterator[list[tuple[int, int, list[bytes]]]]:
    """Lists of (document, first word, words) of bounded size; pieces of one text overlap."""
    held, size = [], 0
    for document, text in enumerate(texts):
        words = text.split()
        step = max(overlap + 1, PIECE_BYTES // (len(text) // (len(words) or 1) + 1))
        for begin in range(0, max(len(words) - overlap, 1), step):
            part = words[begin:begin + step + overlap]
            if part:
                held.append((document, begin, part))
                size += sum(map(len, part)) + len(part)
            if size >= PIECE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _gram_hashes(data: bytes, start: np.ndarray, stop: np.ndarray, words: int) -> np.ndarray:
    return SliceHasher(data).hashes(start[:len(start) - words + 1], stop[words - 1:])


def cut_windows(window: int, buckets: int, frequent: np.ndarray | None):
    """Cutter of super-k-mers: runs of windows of ``window`` words that share a minimiser."""
    gram = min(GRAM_WORDS, window)

    def cut(texts: list[bytes]) -> Strings:
        out = []
        for held in _pieces(texts, window - 1):
            data = b" ".join([w for _, _, part in held for w in part])
            start, stop = _word_bounds(data)
            if len(start) < window:
                continue
            lengths = np.array([len(part) for _, _, part in held])
            piece = np.repeat(np.arange(len(held)), lengths)
            grams = _gram_hashes(data, start, stop, gram)
            low, high, anchor = minimiser_runs(grams, piece[:len(piece) - window + 1] == piece[window - 1:],
                                               window - gram + 1, frequent)
            low, high, anchor = join_equal_runs(grams, piece, low, high, anchor)
            offset = np.array([begin for _, begin, _ in held]) - (np.cumsum(lengths) - lengths)
            out.append((np.array([d for d, _, _ in held])[piece[low]], low + offset[piece[low]],
                        (grams[anchor] % np.uint64(buckets)).astype(np.int64),
                        [data[a:b] for a, b in zip(start[low].tolist(), stop[high + window - 1].tolist())]))
        if not out:
            return Strings(*[np.zeros(0, np.int64)] * 3, [])
        return Strings(*[np.concatenate([x[i] for x in out]) for i in range(3)], [s for x in out for s in x[3]])

    return cut


def judge_windows(window: int):
    """For every window of a bucket, the smallest document that starts it."""

    def judge(rows: list[Packed]) -> list[Verdict]:
        numbers: dict[bytes, int] = {}
        entry = [np.fromiter((numbers.setdefault(s, len(numbers)) for s in row.strings), np.int64, len(row.strings))
                 for row in rows]
        earliest = np.full(len(numbers), exchange.LAST_ID)
        for number, row in zip(entry, rows):
            np.minimum.at(earliest, number, row.first_id)
        data = b" ".join(numbers)
        start, stop = _word_bounds(data)
        words = np.fromiter((s.count(b" ") + 1 for s in numbers), np.int64, len(numbers))
        part = np.repeat(np.arange(len(numbers)), words)
        at = np.flatnonzero(part[:len(part) - window + 1] == part[window - 1:])
        first = first_equal_slice(data, start[at], stop[at + window - 1], part[at])
        keeper = np.full(len(at), exchange.LAST_ID)
        np.minimum.at(keeper, first, earliest[part[at]])
        keeper = keeper[first]
        begins, ends = runs_of(keeper, part[at])
        string = part[at[begins]]
        origin = np.cumsum(words) - words
        out = []
        for number, row in zip(entry, rows):
            which, verdict = spread(number, string, len(numbers))
            goes = row.several[which] | (keeper[begins[verdict]] < row.first_id[which])
            which, verdict = which[goes], verdict[goes]
            left = at[begins[verdict]] - origin[string[verdict]]
            right = at[ends[verdict]] - origin[string[verdict]] + window
            out.append(Verdict(row.ordinal[which], left, right, keeper[begins[verdict]],
                               np.full(len(which), exchange.LAST_ID)))
        return out

    return judge


def remove_repeated_windows(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            window: int = 50) -> DataFrame:
    """Documents without the words of any ``window``-word passage that a smaller id also holds.

    Words are runs without ASCII white space. Adds ``n_words``, ``n_removed`` and ``kept_text`` (the
    words left, joined by single spaces), replacing columns of those names. Windows are judged on
    the input, not on what is left. A null text has no words. A null id comes after all others; rows
    that repeat an id never remove each other's words. The table must be stored or checkpointed.
    """
    texts = exchange.keyed(documents, id_column, text_column)
    count, size = exchange.corpus_size(texts)
    gram = min(GRAM_WORDS, window)

    def grams(sample: list[bytes]) -> np.ndarray:
        data = b" ".join([w for text in sample for w in text.split()])
        start, stop = _word_bounds(data)
        return _gram_hashes(data, start, stop, gram) if len(start) >= gram else np.zeros(0, np.uint64)

    frequent = exchange.frequent_grams(texts, count, grams)
    buckets = max(1, 3 * size // exchange.BUCKET_BYTES)
    spans = exchange.repeated_spans(texts, cut_windows(window, buckets, frequent), judge_windows(window))
    names = [c for c in documents.columns if c not in ("n_words", "n_removed", "kept_text")]
    joined = exchange.with_spans(documents.select(names), spans, id_column, text_column)
    where = {name: i for i, name in enumerate(joined.columns)}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, starts, stops in zip(batch.column(where[text_column]).cast(pa.string()).cast(pa.binary()),
                                           batch.column(where["_starts"]).to_pylist(),
                                           batch.column(where["_stops"]).to_pylist()):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                for a, b in zip(reversed(starts or []), reversed(stops or [])):
                    del words[a:b]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(where[name]) for name in names]
                + [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                [*names, "n_words", "n_removed", "kept_text"])

    schema = joined.select(*names, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                           F.lit("").alias("kept_text")).schema
    return joined.mapInArrow(keep, schema)
