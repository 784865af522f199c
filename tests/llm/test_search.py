"""The ranked search equals a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from corpora import COLUMNS, documents

from scorewise.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(rows, items, k=10):
    counted = [(row[0], Counter(plain_terms(row[1]))) for row in rows]
    counted = [(i, terms) for i, terms in counted if terms]
    size, total = len(counted), sum(sum(terms.values()) for _, terms in counted)
    held = Counter(term for _, terms in counted for term in terms)
    found = []
    for item, text in items:
        scores = []
        for i, terms in counted:
            m = 100 - 75 + 75 * sum(terms.values()) * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * m)) for t in plain_terms(text) if terms[t])
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def ranked(spark, scratch_dir, rows, items, schema=COLUMNS, parts=3):
    search.write_index(spark.createDataFrame(rows, schema).repartition(parts), f"{scratch_dir}/index")
    found = search.search(spark.read.parquet(f"{scratch_dir}/index"), spark.createDataFrame(items, "item_id string, text string, doc_id int"))
    return sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()))


def test_ranking_equals_a_plain_version(spark, scratch_dir):
    rows = documents(3, 300)
    rng = random.Random(4)
    texts = [row[1] for row in rows if row[1]]
    items = [(f"q{i}", " ".join(rng.choice(texts).split()[:rng.randint(1, 40)]), 1) for i in range(25)]
    items += [("none", None, 1), ("empty", "", 1), ("signs", "?! --", 1), ("unknown", "zzzzqq", 1), ("mixed", "ABC-é, x x X", 1)]
    assert ranked(spark, scratch_dir, rows, items) == plain_search(rows, [item[:2] for item in items])


def test_ties_repeats_and_missing_ids(spark, scratch_dir):
    rows = [(i % 40, "same words here") for i in range(60)] + [(None, "same words"), (99, None), (98, "other " * 50)]
    items = [("a", "same words", 1), ("a", "same words", 1), ("b", "other", 1)]
    got = ranked(spark, scratch_dir, rows, items, "doc_id long, text string")
    known = [row for row in rows if row[0] is not None]
    assert [g for g in got if g[0] == "b"] == [("b", 1, 98, next(s for _, _, i, s in got if i == 98))]
    first = [g for g in got if g[0] == "a"]
    assert len(first) == 10 and first[0][2] is None  # the shortest text that holds both words
    assert [g[2] for g in first[1:]] == sorted(i for i, text in known if text == "same words here")[:9]


def test_no_documents(spark, scratch_dir):
    assert ranked(spark, scratch_dir, [], [("a", "b", 1)], "doc_id long, text string") == []
    assert ranked(spark, scratch_dir + "x", [(1, "a b")], [], "doc_id long, text string") == []
