"""Small made-up corpora for tests, with the rows that real ones surprise with."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, score double, start long, tokens int, bucket string, n_removed string"


def documents(seed: int = 1, size: int = 60) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, odd white space and missing values.

    The further columns are there because operators use their names themselves.
    """
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=70))
    lines = "\n".join(" ".join(rng.choices(words, k=4)) for _ in range(12))
    texts: list[str | None] = [None, "", " ", "one", "\n\n", "a  b\tc\x0b d e", "x " * 400, "y" * 900, passage, passage.upper()]
    while len(texts) < size:
        own = " ".join(rng.choices(words, k=rng.randint(5, 150)))
        kind = rng.random()
        if kind < 0.2:
            own = rng.choice(texts[8:])
        elif kind < 0.4:
            own = f"{own} {passage} {own}"
        elif kind < 0.6:
            own = f"{own}\n{lines}\n{own}"
        elif kind < 0.7:
            own = (rng.choice(texts[8:]) or "") + " end"
        texts.append(own)
    texts.append(" ".join(rng.choices(words, k=30_000)))
    ids = rng.sample(range(-5, 10 * size), len(texts))
    return [(i, text, 0.5, 7, 1, "b", None) for i, text in zip(ids, texts)]
