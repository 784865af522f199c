"""SimHash groups, components, token files, decontamination, toxicity and mixing over small corpora."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from corpora import COLUMNS, documents

from pyspark.sql import functions as F
from scorewise.llm import components, decontaminate, mixing, simhash, tokens, toxicity


def components_of(pairs):
    root = {x: x for pair in pairs for x in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root if find(x) != x}


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 60)] + [(5, 5), (9, 1), (1, 9)]
    pairs += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    rng.shuffle(pairs)
    got = components.connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == components_of(pairs)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_masks_hide_any_two_bits_and_leave_small_groups():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(i, 64))
    assert max(64 - m.bit_count() for m in masks) <= 16


def test_simhash_groups_match_a_plain_version(spark):
    rows = documents(4)
    prints = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in prints if a <= b and (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = components_of(links)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {i: (f"{p:016x}", roots.get(i, i)) for i, p in prints.items()}
    assert simhash.simhash_groups(spark.createDataFrame([], COLUMNS)).count() == 0
    odd = simhash.simhash_groups(spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d")], "doc_id long, text string"))
    assert [r.component_id for r in odd.collect()] == [3, 3, 3]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_hold_the_ids_of_whole_texts_in_order(spark, tokenizer, scratch_dir):
    from tokenizers import Tokenizer
    odd = ["  a", "a \n b ", "x\n\n  y\t z", "don't 'S ' s we'll", "<|endoftext|> y <|endoftext|>", "日本 語abc", "12.5% é_1", "\x1c a\x1d\x85 b",
           "ab́c", "ªº µ x² ½", "one'two", "ß×÷ a×b"]
    rows = documents(5) + [(10_000 + i, text, None, None, None, None, None) for i, text in enumerate(odd)]
    path = os.path.join(scratch_dir, "ids")
    tokens.write_token_ids(spark.createDataFrame(rows, COLUMNS).repartition(4), path, tokenizer)
    stored = tokens.read_token_ids(spark, path)
    sums = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokens.token_checksums(stored).collect()}
    whole, start = Tokenizer.from_file(tokenizer), 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert sums[i] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    assert stored.where("doc_id = 10003").count() == 1


def test_token_files_of_no_documents(spark, tokenizer, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    tokens.write_token_ids(spark.createDataFrame([], COLUMNS), path, tokenizer)
    assert spark.read.schema("doc_id long").orc(path).count() == 0


def edits(item: str, text: str) -> int:
    """Fewest edits between the item and any part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_edited_items_are_found_with_their_distance():
    rng = random.Random(6)
    item = decontaminate.Item(1, "".join(rng.choices("abcdef ", k=100)), 16)
    for changes in range(9):
        copy = list(item.text)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "ab"])
        text = "".join(rng.choices("abcdef ", k=40) + copy + rng.choices("abcdef ", k=40))
        expected = edits(item.text, text)
        assert item.distance(text) == expected
        found = decontaminate.matches(text, [item], decontaminate._automaton([item]))
        assert found == ({0: expected} if expected <= item.budget else {})


def test_one_document_of_each_group_stays_also_where_ids_repeat(spark):
    rows = [(1, "the cat sat on the mat", "x"), (2, "The cat sat on the mat", "y"), (2, "a quite different text of its own", "z"),
            (2, "a quite different text of its own", "z"), (3, None, "n"), (4, "", "e"), (None, "nobody knows who wrote this", "u")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(frame).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)
    assert simhash.keep_one_per_group(frame.where("id in ('x', 'y', 'e')")).count() == 2
    assert simhash.keep_one_per_group(frame.limit(0)).count() == 0


def test_decontamination_leaves_clean_and_odd_documents(spark):
    item = "which of these invented words names the river that runs through the old town"
    rows = documents(7) + [(9001, f"intro {item.upper()} outro", *[None] * 5), (9002, item.replace("river", "rover"), *[None] * 5)]
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "one")], "item_id long, text string")
    frame = spark.createDataFrame(rows, COLUMNS)
    found = decontaminate.find_test_items(frame, items).distinct().collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(9001, 1, 0), (9002, 1, 1)]
    assert decontaminate.remove_contaminated(frame, items).count() == len(rows) - 2
    same_id = spark.createDataFrame([(5, item, 0), (5, "clean", 1), (None, item, 2), (None, None, 3)], "doc_id long, text string, doc int")
    assert sorted(r.doc for r in decontaminate.remove_contaminated(same_id, items).collect()) == [1, 3]
    assert decontaminate.remove_contaminated(same_id, items.limit(0)).count() == 4
    assert decontaminate.find_test_items(frame, items.limit(0)).count() == 0
    assert decontaminate.find_test_items(frame.limit(0), items).count() == 0


def test_phrases_cancel_the_terms_that_begin_in_them():
    scorer = toxicity.Scorer(toxicity.ToxicityModel({" vile ": 2.0, " rot": 1.0}, frozenset({" not vile ", " vile weed "})))
    assert list(scorer.hits(" vile not vile weed rotten vile ").values()) == [2.0, 1.0, 2.0]
    assert not scorer.hits(" not vile " * 3)
    assert len(scorer.hits(" not vile and vile " * 100_000)) == 100_000


def test_toxicity_learns_terms_folds_disguises_and_respects_exceptions(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("bcdfgaeou", k=6)) for _ in range(400)]
    rows = []
    for i in range(600):  # made-up texts; "zorgul" and words beginning with "vrix" stand for insults
        text = rng.choices(words, k=rng.randint(10, 80))
        if i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["zorgul", "vrix" + rng.choice(words)]))
        elif i % 20 == 1:
            text.insert(rng.randrange(len(text)), "zorgul river")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.where("doc_id < 400").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(frame.drop("toxic"), labels)
    scored = toxicity.toxicity_scores(frame, model).where("doc_id >= 400")
    assert scored.where("toxic = predicted").count() / scored.count() > 0.95
    probes = [(1, "some ZORGUL here"), (2, "some z0rgul! here"), (3, "some zоrgul here"), (4, "the zorgul river"), (5, None), (6, "")]
    got = {r.doc_id: r for r in toxicity.toxicity_scores(spark.createDataFrame(probes, "doc_id long, text string"), model).collect()}
    assert [got[i].predicted for i in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    assert got[5].score == got[6].score
    blank = toxicity.fit_toxicity(frame, labels.limit(0))
    assert toxicity.toxicity_scores(frame.limit(0), blank).count() == 0


def test_mixing_meets_targets_with_rates_of_zero_or_more(spark):
    rng = random.Random(9)
    kinds = {"x": "abcde", "y": "fghij", "z": "klmno"}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=5)) for _ in range(rng.randint(5, 60))), k)
            for i, k in enumerate(rng.choices("xyz", [6, 3, 1], k=400))] + [(900, None, None), (901, "", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(frame.where("doc_id % 2 = 0"))
    rates = mixing.mixing_rates(frame, model, targets={"x": 0.3, "y": 0.7, "z": 0.0}).checkpoint()
    right = rates.join(frame.withColumnRenamed("domain", "actual"), "doc_id").where("doc_id % 2 = 1 and actual = domain").count()
    assert right > 0.95 * 200
    sums = [F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[i]) for i in range(3)]
    totals = np.array(rates.agg(*sums).first())
    assert np.abs(totals / totals.sum() - [0.3, 0.7, 0.0]).max() < 0.01
    assert rates.agg(F.min("rate")).first()[0] >= 0
    assert mixing.mixing_rates(frame.limit(0), model).count() == 0
    uses = rates.select(F.avg(mixing.copies_for(F.lit(1.3), "doc_id"))).first()[0]
    assert 1.2 < uses < 1.4


def test_rates_of_many_domains_meet_targets_and_a_miss_is_told(spark, caplog):
    rng = np.random.default_rng(3)
    domains, sizes = 200, rng.integers(0, 500, 3000)
    posteriors = 0.9 * np.eye(domains)[rng.integers(0, domains, 3000)] + 0.1 * rng.dirichlet(np.ones(domains), 3000)
    members = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(sizes, posteriors)], "tokens long, posterior array<double>")
    targets = rng.uniform(1, 2, domains)
    rates = np.ones(len(sizes))
    for step in mixing.fit_rates(members, domains, targets, 1.0):
        rates = np.maximum(0, rates + posteriors @ step)
    totals = (rates * sizes) @ posteriors
    assert np.abs(totals / totals.sum() - targets / targets.sum()).max() < 1e-5
    assert not caplog.records
    alike = spark.createDataFrame([(10, [0.5, 0.5])] * 4, "tokens long, posterior array<double>")
    mixing.fit_rates(alike, 2, np.array([0.9, 0.1]), 1.0)
    assert "misses its target" in caplog.text


def test_a_rare_domain_is_learned_and_an_unknown_target_is_an_error(spark):
    rng = random.Random(10)
    rows = [(i, " ".join("".join(rng.choices("fghij" if i % 1000 == 7 else "abcde", k=5)) for _ in range(30)), "rare" if i % 1000 == 7 else "common")
            for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(frame, rows=100)
    assert model.domains == ["common", "rare"]
    rates = mixing.mixing_rates(frame.drop("domain"), model, targets={"common": 0.9, "rare": 0.1})
    assert sorted(r.doc_id for r in rates.where("domain = 'rare'").collect()) == [7, 1007, 2007, 3007]
    with pytest.raises(ValueError, match="other"):
        mixing.mixing_rates(frame, model, targets={"common": 0.5, "other": 0.5})


def test_mixing_counts_the_tokens_that_are_written(spark, tokenizer):
    from tokenizers import Tokenizer
    texts = ["plain words of a text", "extraordinarily uncharacteristic", "これは空白のない文です。" * 5, " ", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = mixing.fit_domains(frame.withColumn("domain", F.lit("all")))
    whole = Tokenizer.from_file(tokenizer)
    assert {r.doc_id: r.tokens for r in mixing.mixing_rates(frame, model, tokenizer=tokenizer).collect()} == {
        i: len(whole.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}
