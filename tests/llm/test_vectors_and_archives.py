"""Near vectors against all pairs, and WARC round trips and salvage."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from scorewise.llm import vectors, warc


def plain_groups(rows, least):
    sound = [(i, np.array(v, float)) for i, v in rows if v and None not in v and len(v) == 12 and np.isfinite(v).all() and any(v)]
    near = {i: {j for j, w in sound if j != i and v @ w / np.sqrt((v @ v) * (w @ w)) >= least} for i, v in sound}
    out = {}
    for i, _ in rows:
        reached, waiting = {i}, [i]
        while waiting:
            new = near.get(waiting.pop(), set()) - reached
            reached |= new
            waiting += new
        out[i] = len(near.get(i, ())), min(reached), min(reached) == i
    return out


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INTERVAL_ROWS", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 12))
    data = [(centres[rng.integers(12)] + rng.normal(size=12) * rng.choice([0.1, 0.35, 1])).tolist() for _ in range(400)]
    data += [data[0]] * 5 + [[2 * x for x in data[1]], None, [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [], [1.0, 2.0]]
    rows = list(zip(rng.permutation(len(data)).tolist(), data))
    got = vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == plain_groups(rows, 0.9)
    assert vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vectors_of_each_length_are_grouped_among_themselves(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [3.0, 0.1]), (7, [5.0])]
    got = vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (0, 7)}


def test_different_vectors_may_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(vectors, "INTERVAL_ROWS", 2)
    monkeypatch.setattr(vectors, "MOST_STRETCHES", 2)
    rows = [(7, [1.0, 0.0, 0.0]), (7, [0.0, 1.0, 0.0]), (8, [1.0, 0.1, 0.0]), (9, [1.0, 0.0, 0.1]), (7, [0.0, 0.0, 1.0]), (3, [0.0, 0.1, 1.0]),
            (5, [-1.0, 0.0, 0.0]), (5, [-1.0, 0.0, 0.0]), (None, [-1.0, 0.0, 0.0])]
    got = vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in got) == [
        (0, 0, 0), (3, 1, 3), (5, 1, 5), (5, 1, 5), (7, 0, 7), (7, 1, 3), (7, 2, 7), (8, 2, 7), (9, 2, 7)]


def test_archive_round_trip(spark, scratch_dir):
    large = "<p>page</p>" * 40
    rows = [(5, "http://a/ b", large, 1), (3, "http://a", large, 1), (9, None, large, 1), (4, "u", "short", 1), (6, "u", "short", 1),
            (7, "u", None, 1), (8, "u", "", 1), (None, "u", large, 1), (2, "u", "WARC/1.1\r\n\r\n" * 20 + "é\x1f", 1)]
    path = os.path.join(scratch_dir, "warc")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string, payload int"), path)
    got = warc.read_warc(spark, path).collect()
    assert {r.gap_reason for r in got} == {None}
    kept = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        revisit = html == large and i != 3
        assert kept[i] == ("revisit" if revisit else "response", 3 if revisit else None, len(data), hashlib.sha256(data).hexdigest())
        assert revisit or next(bytes(r.payload) for r in got if r.page_id == i) == data


def test_archive_of_no_pages(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0


def test_salvage_recovers_later_records_and_names_the_gaps():
    records = [warc.record(i, "http://x", b"page %d " % i * 30, hashlib.sha256(b"page %d " % i * 30).hexdigest(), None) for i in range(5)]
    members = [warc.compress(r + warc.RECORD_END) for r in records]
    damaged = members[3][:60] + b"\0\0" + members[3][62:]  # deliberately corrupted
    archive = members[0] + members[1][:40] + members[2] + b"junk" + damaged + members[4]
    found = list(warc.salvage(archive))
    assert [x.fields["x-page-id"] for x in found if isinstance(x, warc.Record)] == ["0", "2", "4"]
    gaps = [x for x in found if isinstance(x, warc.Gap)]
    assert [(g.start, g.stop) for g in gaps] == [(len(members[0]), len(members[0]) + 40), (len(archive) - len(members[4] + damaged) - 4, len(archive) - len(members[4]))]
    plain = warc.RECORD_END.join([records[0], records[1][:90], records[2], records[3].replace(b"page", b"pace", 1), records[4]]) + warc.RECORD_END
    assert [x.fields["x-page-id"] for x in warc.salvage(plain) if isinstance(x, warc.Record)] == ["0", "2", "4"]
    assert list(warc.salvage(b"")) == []


def test_salvage_of_a_plain_archive_with_gzipped_payloads_and_a_damaged_start():
    payloads = [b"first page", warc.compress(b"<p>a gzipped response</p>"), b"third page", warc.compress(b"another")]
    records = [warc.record(i, "http://x", p, hashlib.sha256(p).hexdigest(), None) for i, p in enumerate(payloads)]
    plain = warc.RECORD_END.join(records) + warc.RECORD_END
    damaged = records[1].replace(b"WARC/1.1", b"WARX/1.1", 1)  # deliberately corrupted
    for before, lost in [(b"junk" + plain, []), (plain.replace(b"WARC/1.1", b"WARX/1.1", 1), [0]),
                         (damaged + warc.RECORD_END + plain, []), (warc.compress(records[2]) + b"junk" + plain, [])]:
        found = list(warc.salvage(before))
        kept = [x for x in found if isinstance(x, warc.Record)]
        assert [x.body for x in kept][-4 + len(lost):] == payloads[len(lost):]
        assert all(before[x.start:].startswith((b"WARC/1.1", warc.GZIP_START)) for x in kept)
        assert any(isinstance(x, warc.Gap) for x in found)
