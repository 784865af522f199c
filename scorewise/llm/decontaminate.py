"""Find test items inside documents, also where some characters were changed.

An item with an error budget of k edits is split into k + 1 pieces: any copy within the budget still
holds one piece unchanged. One automaton finds all pieces of all items in a single pass over a text,
and Myers' bit-parallel distance verifies the surroundings of each hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.llm import ship_package

PIECE_CHARS = 16
GROUP_CHARS = 8 << 20


def normalise(text: str | None) -> str:
    """Lower case with single blanks, so that neither counts as an edit."""
    return " ".join((text or "").lower().split())


class Item:
    """A normalised test item, its edit budget and its pieces with their places."""

    def __init__(self, key: int, text: str, piece_chars: int):
        self.key, self.text = key, text
        count = max(1, len(text) // piece_chars)
        self.budget = count - 1
        edges = [len(text) * i // count for i in range(count + 1)]
        self.pieces = [(text[a:b], a) for a, b in zip(edges[:-1], edges[1:])]
        self._masks: dict[str, int] = {}
        for i, letter in enumerate(text):
            self._masks[letter] = self._masks.get(letter, 0) | 1 << i

    def distance(self, text: str) -> int:
        """Fewest edits between the item and any part of ``text`` (Myers' bit-parallel algorithm)."""
        if self.text in text:
            return 0
        size = len(self.text)
        every, last = (1 << size) - 1, 1 << size - 1
        plus, minus, score, least = every, 0, size, size
        for letter in text:
            equal = self._masks.get(letter, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | every & ~(horizontal | plus), plus & horizontal
            if up & last:
                score += 1
            elif down & last:
                score -= 1
                least = min(least, score)
            up, down = up << 1 & every, down << 1 & every
            plus, minus = down | every & ~(vertical | up), up & vertical
        return least


def _automaton(items: list[Item]) -> ahocorasick.Automaton:
    places: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for piece, begin in item.pieces:
            places.setdefault(piece, []).append((number, begin + len(piece)))
    found = ahocorasick.Automaton()
    for piece, where in places.items():
        found.add_word(piece, where)
    found.make_automaton()
    return found


def matches(text: str, items: list[Item], pieces: ahocorasick.Automaton) -> dict[int, int]:
    """Number of every item found in a normalised text, with its smallest distance.

    Hits of an item whose places agree within its budget are verified together.
    """
    begins: dict[int, set[int]] = {}
    for end, where in pieces.iter(text):
        for number, offset in where:
            begins.setdefault(number, set()).add(end + 1 - offset)
    found = {}
    for number, places in begins.items():
        item, ordered = items[number], sorted(places)
        while ordered and found.get(number) != 0:
            low = high = ordered[0]
            while ordered and ordered[0] <= high + item.budget:
                high = ordered.pop(0)
            distance = item.distance(text[max(0, low - item.budget):high + len(item.text) + item.budget])
            if distance <= item.budget:
                found[number] = min(distance, found.get(number, distance))
    return found


def item_groups(items: DataFrame, id_column: str, text_column: str, least_chars: int) -> list[list[tuple[int, str]]]:
    """Ids and normalised texts of all items that are long enough, in groups of bounded size."""
    rows = items.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).where(
        F.length(text_column) >= least_chars)
    groups, size = [[]], 0
    for key, text in rows.toLocalIterator():
        if len(text := normalise(text)) < least_chars:
            continue
        if size > GROUP_CHARS:
            groups.append([])
            size = 0
        groups[-1].append((key, text))
        size += len(text)
    return groups


def find_test_items(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_id_column: str = "item_id", item_text_column: str = "text", piece_chars: int = PIECE_CHARS,
                    least_chars: int = 32) -> DataFrame:
    """Documents that hold a test item: ``id_column, item_id_column, distance``, one row per pair.

    Case and white space are ignored. An item may differ by one edit less than it has pieces of
    ``piece_chars`` characters, about 6 % of its length. Items under ``least_chars`` characters, null ones
    too, say nothing about contamination and match nothing. Repeated documents and items each get their
    rows. Items go to the workers in groups of bounded size, each in a pass of its own.
    """
    ship_package(documents.sparkSession)
    groups = item_groups(items, item_id_column, item_text_column, least_chars)

    def search(group: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = [Item(key, text, piece_chars) for key, text in group]
            pieces = _automaton(known) if known else None
            for batch in batches:
                out = [(key, known[number].key, distance) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                       for number, distance in (matches(normalise(text.as_py()), known, pieces) if known else {}).items()]
                columns = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "item", "distance"])

        return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
            find, "doc long, item long, distance long")

    return reduce(DataFrame.unionByName, map(search, groups)).select(
        F.col("doc").alias(id_column), F.col("item").alias(item_id_column), "distance")


def remove_contaminated(documents: DataFrame, items: DataFrame, text_column: str = "text", item_id_column: str = "item_id",
                        item_text_column: str = "text", piece_chars: int = PIECE_CHARS, least_chars: int = 32) -> DataFrame:
    """Documents that hold no test item (see ``find_test_items``), with their columns.

    Every row is judged by its own text, whatever its id.
    """
    ship_package(documents.sparkSession)
    place = documents.columns.index(text_column)

    def without(group: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = [Item(key, text, piece_chars) for key, text in group]
            pieces = _automaton(known)
            for batch in batches:
                clean = [not matches(normalise(text.as_py()), known, pieces) for text in batch.column(place)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return keep

    for group in filter(None, item_groups(items, item_id_column, item_text_column, least_chars)):
        documents = documents.mapInArrow(without(group), documents.schema)
    return documents
