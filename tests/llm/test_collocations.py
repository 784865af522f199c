"""Phrases and their scores equal those of a plain count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from scorewise.llm import collocations as co


def plain_collocations(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        kept = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up_rows(seed=2, size=400):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "ﬀ", "z\x1cz", "new", "york", "city", "hall", "a-b", "日本", " ", "X1"]
    phrases = ["New York City Hall", "the of the of the", "new york", "a-b  é", "日本\tz\x1cz"]
    rows = [(None, "en"), ("", None), (" .,;", "fr"), ("the " * 9000, "en"), ("new york city " * 3000, None)]
    for _ in range(size):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else " ".join(rng.choices(words, k=rng.randint(1, 25)))
                 for _ in range(rng.randint(1, 12))]
        rows.append(("".join(p + rng.choice([" ", ". ", "\n", "\x0b", "  ", "\t"]) for p in parts), rng.choice(["en", "en", "fr", None, "und"])))
    return rows + rows[10:30]


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(text, lang, 1, "x") for text, lang in rows], "text string, lang string, score int, phrase string")
    return sorted(map(tuple, co.collocations(frame, **options).collect()))


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    for least, top in ((30, 2000), (5, 7)):
        expected = plain_collocations(rows, least, top)
        assert len(expected) > 10
        assert mined(spark, rows, least=least, top=top) == expected


def test_chunks_share_words_and_count_each_phrase_once():
    rng = random.Random(1)
    words = [rng.choice("abcdefghij").encode() for _ in range(10_000)]
    own = []
    for chunk, shared in co.chunks_of(words):
        parts = chunk.split(b" ")
        own += parts[:len(parts) - shared]
    assert own == words


def test_no_rows_and_no_frequent_phrases(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("a few words", "en")]) == []
