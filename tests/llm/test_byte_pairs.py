"""Ids of the byte-pair coder equal those of the tiktoken library, and decode to the exact text."""

from __future__ import annotations

import base64
import random

import numpy as np
import tiktoken
from corpora import COLUMNS, documents

from scorewise.llm import byte_pairs


def plain_encoding() -> tiktoken.Encoding:
    with open(byte_pairs.rank_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_text(rng: random.Random, size: int) -> str:
    """Made-up text of words, endings and runs of blanks, which are the hardest to split in chunks."""
    parts = ["the", " of", "'ll", "'", "l", "  ", " ", "\n", "\n \n", "42", " 7", "!?", "é", "日本", " ", "🙂", "\t", "don't"]
    return "".join(rng.choices(parts, k=size))


def encoded(spark, rows, schema):
    ids = byte_pairs.encode_texts(spark.createDataFrame(rows, schema), byte_pairs.rank_file())
    return byte_pairs.decode_ids(ids, byte_pairs.rank_file())


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(5)
    rows = documents(6, 40)
    rows += [(10_000 + i, odd_text(rng, 120_000), 0.0, 0, 0, "", "") for i in range(3)]
    # an endless word, and blanks between two words, that no chunk can split
    rows += [(20_000, "b" * 300_000 + " end", 0.0, 0, 0, "", ""), (20_001, "a" + " " * 90_000 + "b" * 70_000, 0.0, 0, 0, "", "")]
    plain = plain_encoding()
    got = {r.doc_id: r for r in encoded(spark, rows, COLUMNS).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == plain.encode_ordinary(text or ""), doc_id
        assert bytes(got[doc_id].decoded) == (text or "").encode(), doc_id


def test_repeated_and_missing_rows(spark):
    long_text = "word " * 20_000
    rows = [(1, long_text), (1, long_text), (None, long_text), (None, None), (2, "")]
    got = encoded(spark, rows, "doc_id long, text string").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, len(r.decoded)) for r in got) == sorted(
        (i is None, i or 0, len(t or "")) for i, t in rows)
    assert encoded(spark, [], "doc_id long, text string").count() == 0


def test_a_million_blanks(spark):
    text = "x" + " " * 1_000_000 + "y"
    assert bytes(encoded(spark, [(1, text)], "doc_id long, text string").first().decoded) == text.encode()


def test_seams_lie_where_the_whole_text_is_split():
    coder = byte_pairs.BytePairs(byte_pairs.rank_file(), byte_pairs.SPLIT)
    rng = random.Random(9)
    for _ in range(20):
        text = odd_text(rng, 60_000)
        chunk = text[:byte_pairs.CHUNK + byte_pairs.OVERLAP]
        seam = byte_pairs.CHUNK + coder.seam(chunk)
        assert seam in set(coder._ends(text))
        assert coder.encode(text[:seam]) + coder.encode(text[seam:]) == coder.encode(text)
