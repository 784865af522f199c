"""Removal of repeated windows, byte strings and line blocks against plain versions over small corpora."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from corpora import COLUMNS, documents

from scorewise.llm import exchange, lines, slices, substrings, suffixes


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def plain_windows(rows, window):
    texts = {i: (text or "").encode().split() for i, text, *_ in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k:k + window]), i)
    out = {}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = len(words), len(gone), digest(b" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def plain_bytes(rows, window):
    texts = [(i, (text or "").encode()) for i, text, *_ in rows]
    seen = Counter(t[k:k + window] for _, t in texts for k in range(len(t) - window + 1))
    out = {}
    for i, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for k in range(len(text) - window + 1):
            if seen[text[k:k + window]] > 1:
                gone[k + 1:k + 1 + window] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        out[i] = len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), digest(kept)
    return out


def plain_lines(rows):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        parts, gone = (text or "").split("\n"), set()
        for k, pair in enumerate(zip(parts, parts[1:])):
            if pair in seen:
                gone |= {k, k + 1}
            seen.add(pair)
        out[i] = len(parts), len(gone), "\n".join(p for k, p in enumerate(parts) if k not in gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_windows_match_a_plain_version(spark, seed):
    rows = documents(seed)
    kept = substrings.remove_repeated_windows(spark.createDataFrame(rows, COLUMNS).repartition(3).checkpoint(), window=20)
    assert [c for c in kept.columns if c in ("score", "bucket")] == ["score", "bucket"]
    got = {r.doc_id: (r.n_words, r.n_removed, digest(r.kept_text.encode())) for r in kept.collect()}
    assert got == plain_windows(rows, 20)
    assert sum(x[1] for x in got.values()) > 100


@pytest.mark.parametrize("seed", [1, 2])
def test_byte_strings_match_a_plain_version(spark, seed):
    rows = documents(seed)
    kept = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, COLUMNS).repartition(3).checkpoint(), window=80)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, digest(bytes(r.kept_bytes))) for r in kept.collect()}
    assert got == plain_bytes(rows, 80)


def test_ranges_divided_by_gram_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(suffixes, "MOST_RANGES", 3)
    rows = documents(3)
    kept = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, COLUMNS).repartition(3).checkpoint(), window=80)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, digest(bytes(r.kept_bytes))) for r in kept.collect()} == plain_bytes(rows, 80)


def test_texts_that_repeat_themselves_match_plain_versions(spark):
    texts = ["y" * 500, "y" * 500, "ab" * 300, "cat dog " * 90, "z" * 81, "z" * 80 + "q", "dog cat " * 60 + "end", "no " * 21, "a b c " * 30 + "x " * 30, "w" * 300 + "v" * 300]
    rows = [(i, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    words = {r.doc_id: (r.n_words, r.n_removed, digest(r.kept_text.encode())) for r in substrings.remove_repeated_windows(frame, window=20).collect()}
    assert words == plain_windows(rows, 20)
    kept = suffixes.remove_repeated_bytes(frame, window=80).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, digest(bytes(r.kept_bytes))) for r in kept} == plain_bytes(rows, 80)


@pytest.mark.parametrize("operator, text", [(substrings, b"word " * 400_000), (suffixes, b"a" * 2_000_000)])
def test_a_long_run_of_one_word_or_letter_is_one_string_a_piece(operator, text):
    cut = substrings.cut_windows(50, 8, None) if operator is substrings else suffixes.cut_suffixes(200, None, [])
    assert len(cut([text]).text) <= 2


def test_line_blocks_match_a_plain_version(spark):
    rows = documents(3)
    kept = lines.remove_repeated_lines(spark.createDataFrame(rows, COLUMNS).repartition(3).checkpoint())
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_text) for r in kept.collect()}
    assert got == plain_lines(rows)
    assert sum(x[1] for x in got.values()) > 20


def test_short_blocks_go_whatever_stands_around_them(spark):
    rows = []
    for size in range(2, 7):
        block = [f"line {k} of a block of {size}" for k in range(size)]
        for copy in range(10):
            own = [f"line {k} of text {copy} around {size}" for k in range(8)]
            rows.append((100 * size + copy, "\n".join(own[:copy % 8] + block + own[copy % 8:]), size))
    frame = spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(3).checkpoint()
    for r in lines.remove_repeated_lines(frame).collect():
        assert r.n_removed == (r.size if r.doc_id % 100 else 0)
        assert "block" not in r.kept_text or r.doc_id % 100 == 0


@pytest.mark.parametrize("operator", [substrings.remove_repeated_windows, suffixes.remove_repeated_bytes, lines.remove_repeated_lines])
def test_empty_table_and_repeated_or_missing_ids(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).count() == 0
    text = "\n".join(f"line number {i} of a text that is here twice" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, None), (None, None)]
    got = operator(spark.createDataFrame(rows, "doc_id long, text string").checkpoint()).collect()
    assert len(got) == len(rows)
    assert next(r.n_removed for r in got if r.doc_id is None and r.text) > 0


def test_merge_of_front_coded_runs_sorts_and_knows_shared_prefixes():
    rng = np.random.default_rng(4)
    runs = [[bytes(rng.integers(97, 99, rng.integers(1, 12)).tolist()) for _ in range(size)] for size in (0, 1, 7, 30, 30)]
    merged = list(suffixes.merge_runs([suffixes.front_code(run)[1] for run in runs]))
    assert [s for _, s, _ in merged] == sorted(s for run in runs for s in run)
    for (_, a, _), (_, b, shared) in zip(merged, merged[1:]):
        assert shared == suffixes.common_prefix(a, b)


def test_equal_hashes_of_different_slices_are_told_apart(monkeypatch):
    monkeypatch.setattr(slices.SliceHasher, "hashes", lambda self, start, stop: np.zeros(len(start), np.uint64))
    start = np.array([0, 2, 4, 6])
    assert slices.first_equal_slice(b"ababcdab", start, start + 2, np.arange(4)).tolist() == [0, 0, 2, 0]


def test_a_very_common_passage_does_not_gather_its_surroundings_in_one_bucket(spark):
    rng = np.random.default_rng(5)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [(" ".join(f"w{x}" for x in rng.integers(0, 10**6, 60)) + f" {passage} "
              + " ".join(f"w{x}" for x in rng.integers(0, 10**6, 60))).encode() for _ in range(400)]
    start, stop = substrings._word_bounds(b" ".join(texts))
    grams = substrings._gram_hashes(b" ".join(texts), start, stop, 4)
    value, times = np.unique(grams, return_counts=True)
    table = np.zeros(1 << 20, np.uint8)
    table[value[times > 50] & np.uint64((1 << 20) - 1)] = 1
    most = [np.bincount(substrings.cut_windows(50, 10**6, t)(texts).bucket).max() for t in (None, table)]
    assert most[1] < most[0] / 10
