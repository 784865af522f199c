"""Remove byte strings that occur elsewhere, by a merge sort of suffixes that never re-reads known prefixes.

Every window of the wanted length holds an anchor: its gram of the smallest hash. The text around an
anchor is written as the suffix that begins there, followed by what stands before it. Each block of
documents sorts its suffixes into a run, sends the run front-coded to the ranges of the global order,
and each range merges its runs with a loser tree that compares only bytes beyond the prefix already
known to be shared. Suffixes that share a gram come out side by side, and among those neighbours the
windows are counted exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm import exchange
from scorewise.llm.exchange import Packed, Strings, Verdict
from scorewise.llm.slices import SliceHasher, first_equal_slice, join_equal_runs, minimiser_runs, runs_of, spread

GRAM_BYTES = 32
PIECE_BYTES = 2 << 20
# Ranges that splitters are learned for; a larger corpus divides each range further by the hash of the gram.
MOST_RANGES = 4096


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share their first ``known`` bytes."""
    limit = min(len(a), len(b))
    while known < limit:
        size = min(64, limit - known)
        x, y = a[known:known + size], b[known:known + size]
        if x != y:
            return known + size - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        known += size
    return limit


def front_code(strings: list[bytes]) -> tuple[np.ndarray, tuple[list[int], list[bytes]]]:
    """Sort strings and store each as the length of its predecessor's prefix and the rest."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shared, rests, previous = [], [], b""
    for i in order:
        string = strings[i]
        length = common_prefix(previous, string)
        shared.append(length)
        rests.append(string[length:])
        previous = string
    return np.array(order), (shared, rests)


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge front-coded runs: the run, the string, and the prefix it shares with the one before.

    A loser tree keeps, for each waiting string, the prefix it shares with the string that beat it.
    The longer shared prefix wins without a look at the text; equal ones are compared beyond it.
    """
    size = len(runs)
    position = [0] * size
    head = [rests[0] if rests else b"" for _, rests in runs]
    known = [0 if rests else -1 for _, rests in runs]

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = head[a], head[b]
        length = common_prefix(x, y, known[a])
        if x[length:length + 1] > y[length:length + 1]:
            a, b = b, a
        known[b] = length
        return a, b

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while known[best] >= 0:
        yield best, head[best], known[best]
        position[best] += 1
        shared, rests = runs[best]
        if position[best] < len(rests):
            known[best] = shared[position[best]]
            head[best] = head[best][:known[best]] + rests[position[best]]
        else:
            known[best] = -1
        node = (best + size) // 2
        while node:
            other = losers[node]
            if known[other] > known[best]:
                best, losers[node] = other, best
            elif known[other] == known[best]:
                best, losers[node] = play(best, other)
            node //= 2


def _pieces(texts: list[bytes], overlap: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (document, first byte, bytes) of bounded size; pieces of one text overlap."""
    held, size = [], 0
    for document, text in enumerate(texts):
        for begin in range(0, max(len(text) - overlap, 0), PIECE_BYTES):
            held.append((document, begin, text[begin:begin + PIECE_BYTES + overlap]))
            size += len(held[-1][2])
            if size >= PIECE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def cut_suffixes(window: int, frequent: np.ndarray | None, splitters: list[bytes], shares: int = 1):
    """Cutter of anchored suffixes; the bucket is the range of the suffix between the splitters, and its share there.

    Suffixes that begin with the same gram always fall in one bucket.
    """
    gram = min(GRAM_BYTES, window)

    def cut(texts: list[bytes]) -> Strings:
        out = []
        for held in _pieces(texts, window - 1):
            data = b"".join([part for _, _, part in held])
            lengths = np.array([len(part) for _, _, part in held])
            piece = np.repeat(np.arange(len(held)), lengths)
            at = np.arange(len(data) - gram + 1)
            grams = SliceHasher(data).hashes(at, at + gram)
            runs = minimiser_runs(grams, piece[:len(piece) - window + 1] == piece[window - 1:], window - gram + 1, frequent)
            low, high, anchor = join_equal_runs(grams, piece, *runs)
            offset = np.array([begin for _, begin, _ in held]) - (np.cumsum(lengths) - lengths)
            strings = [data[x:b] + data[a:x] + (x - a).to_bytes(2) for a, b, x in
                       zip(low.tolist(), (high + window).tolist(), anchor.tolist())]
            out.append((np.array([d for d, _, _ in held])[piece[low]], low + offset[piece[low]],
                        np.array([bisect_right(splitters, s[:gram]) * shares + crc32(s[:gram]) % shares for s in strings],
                                 np.int64), strings))
        if not out:
            return Strings(*[np.zeros(0, np.int64)] * 3, [])
        return Strings(*[np.concatenate([x[i] for x in out]) for i in range(3)], [s for x in out for s in x[3]])

    return cut


def _context(suffix: bytes) -> bytes:
    """The stretch of text as it stood in its document."""
    before = int.from_bytes(suffix[-2:])
    return suffix[len(suffix) - 2 - before:-2] + suffix[:len(suffix) - 2 - before]


def judge_suffixes(window: int):
    """Merge the runs of a range and mark each window that occurs at least twice."""
    gram = min(GRAM_BYTES, window)

    def judge(rows: list[Packed]) -> list[Verdict]:
        entry = [[] for _ in rows]
        strings, group, previous = [], [], None
        for row, string, shared in merge_runs([row.strings for row in rows]):
            if string != previous:
                group.append(group[-1] + (shared < gram) if group else 0)
                strings.append(string)
                previous = string
            entry[row].append(len(strings) - 1)
        entry = [np.array(x, np.int64) for x in entry]
        total = np.zeros(len(strings), np.int64)
        for number, row in zip(entry, rows):
            total += np.bincount(number, row.count, len(strings)).astype(np.int64)
        # windows can be equal within one string only if its first gram comes back in it
        compared = (np.bincount(group)[group] > 1) | np.fromiter((s.find(s[:gram], 1) > 0 for s in strings), bool, len(strings))
        mixed, alone = np.flatnonzero(compared), np.flatnonzero(~compared & (total > 1))
        contexts = [_context(strings[i]) for i in mixed.tolist()]
        length = np.fromiter(map(len, contexts), np.int64, len(contexts))
        origin = np.cumsum(length) - length
        part = np.repeat(np.arange(len(contexts)), length - window + 1)
        at = np.arange(len(part)) + part * (window - 1)
        first = first_equal_slice(b"".join(contexts), at, at + window, part)
        repeated = np.bincount(first, total[mixed[part]], len(at))[first] > 1 if len(at) else np.zeros(0, bool)
        begins, ends = runs_of(repeated, part) if len(at) else (np.zeros(0, np.int64),) * 2
        begins, ends = begins[repeated[begins]], ends[repeated[begins]]
        string = np.concatenate((mixed[part[begins]], alone)).astype(np.int64)
        left = np.concatenate((at[begins] - origin[part[begins]], np.zeros(len(alone), np.int64)))
        right = np.concatenate((at[ends] - origin[part[begins]] + window,
                                np.array([len(strings[i]) - 2 for i in alone.tolist()], np.int64)))
        order = np.argsort(string, kind="stable")
        string, left, right = string[order], left[order], right[order]
        out = []
        for number, row in zip(entry, rows):
            which, verdict = spread(number, string, len(strings))
            keeper = np.full(len(which), exchange.ALWAYS)
            out.append(Verdict(row.ordinal[which], left[verdict], right[verdict], keeper, keeper))
        return out

    return judge


def range_splitters(texts: DataFrame, count: int, ranges: int, window: int, frequent: np.ndarray) -> list[bytes]:
    """Grams that divide the global order of suffixes into about ``ranges`` even parts.

    Learned from a few suffixes per range; any splitters give the same spans.
    """
    gram = min(GRAM_BYTES, window)
    cut = cut_suffixes(window, frequent, [])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cut([x or b"" for x in batch.column(0).cast(pa.binary()).to_pylist()]).text
            yield pa.RecordBatch.from_arrays([pa.array(sorted({s[:gram] for s in found}), pa.binary())], ["gram"])

    sample = texts.select("_text").sample(min(1.0, max(256, 2 * ranges) / max(count, 1)), 7)
    rows = (sample.mapInArrow(anchors, "gram binary").distinct().orderBy(F.xxhash64("gram")).limit(64 * ranges)
            .toPandas()["gram"].map(bytes).sort_values().tolist())
    return [rows[i * len(rows) // ranges] for i in range(1, ranges)] if len(rows) >= ranges else rows


def remove_repeated_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          window: int = 200) -> DataFrame:
    """Documents without the bytes of any ``window``-byte string that also starts elsewhere.

    Texts are read as UTF-8 and a null text is empty. Occurrences in the same document count, also
    overlapping ones, and so do rows that repeat an id; nothing matches across documents. Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept_bytes`` (binary, since a cut
    may part a character), replacing columns of those names. The table must be stored or checkpointed.
    """
    texts = exchange.keyed(documents, id_column, text_column)
    count, size = exchange.corpus_size(texts)
    gram = min(GRAM_BYTES, window)

    def grams(sample: list[bytes]) -> np.ndarray:
        data = b"".join(sample)
        at = np.arange(max(0, len(data) - gram + 1))
        return SliceHasher(data).hashes(at, at + gram)

    frequent = exchange.frequent_grams(texts, count, grams)
    buckets = max(1, 3 * size // exchange.BUCKET_BYTES)
    shares = -(-buckets // MOST_RANGES)
    splitters = range_splitters(texts, count, -(-buckets // shares), window, frequent)
    spans = exchange.repeated_spans(texts, cut_suffixes(window, frequent, splitters, shares), judge_suffixes(window), front_code)
    names = [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept_bytes")]
    joined = exchange.with_spans(documents.select(names), spans, id_column, text_column)
    raw = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0).cast("long")), F.col("_stops")).alias("a"),
                        F.concat(F.col("_starts"), F.array(F.octet_length(text_column).cast("long"))).alias("b"))
    kept = F.when(F.col("_starts").isNull(), raw).otherwise(F.aggregate(
        gaps, F.lit(b""), lambda text, gap: F.concat(text, F.substring(raw, gap["a"].cast("int") + 1,
                                                                       (gap["b"] - gap["a"]).cast("int")))))
    return joined.select(
        *names, F.octet_length(raw).cast("long").alias("n_bytes"),
        F.coalesce(F.aggregate(F.arrays_zip(F.col("_starts").alias("a"), F.col("_stops").alias("b")),
                               F.lit(0).cast("long"), lambda total, x: total + x["b"] - x["a"]),
                   F.lit(0).cast("long")).alias("n_removed"),
        F.when(F.col("_starts").isNull(), 0).otherwise(F.size("_starts")).cast("long").alias("n_spans"), kept.alias("kept_bytes"))
