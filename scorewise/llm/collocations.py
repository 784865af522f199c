"""Mine phrases whose words keep company, from a dictionary of repeated text chunks.

Texts are parsed into chunks that end where the words themselves say so, each reaching a few words into the next. Equal
stretches of text thus become equal chunks, whatever stands around them. Phrases are counted once per distinct chunk,
weighted by how often the parse uses it; a phrase belongs to the chunk in which it starts before the shared words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewise.llm import ship_package
from scorewise.operators.ranking import checkpoint_reliably

LONGEST = 4
BLOCK_BYTES = 16 << 20
#: Pieces of up to this many words are one chunk. In longer ones, one word in eight begins a chunk.
SHORT_PIECE = 12
TRIGGER = 8
LONGEST_CHUNK = 4096
#: Punctuation and line ends part pieces, tabs count as blanks, A-Z as a-z.
PIECE_BYTES = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
#: Smallest and largest table of marks for frequent phrases.
MARK_BITS = (1 << 20, 1 << 29)
HASH_FACTOR = 0x9E3779B97F4A7C15


def chunks_of(words: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """Chunks of a piece, each with the number of last words that belong to the next chunk."""
    begin = 0
    if len(words) > SHORT_PIECE:
        starts = {word: xxhash.xxh64_intdigest(word) % TRIGGER == 0 for word in set(words)}
        for i in range(LONGEST, len(words)):
            if i - begin >= LONGEST and starts[words[i]] or i - begin == LONGEST_CHUNK:
                shared = min(LONGEST - 1, len(words) - i)
                yield b" ".join(words[begin:i + shared]), shared
                begin = i
    yield b" ".join(words[begin:]), 0


def parse_chunks(documents: DataFrame, text_column: str, group_column: str) -> DataFrame:
    """The distinct chunks of all texts, per group, with their numbers of uses: ``grp, chunk, shared, uses``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: dict[str, Counter] = {}
            size = 0
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = uses.setdefault(group, Counter())
                text = (text.as_py() or b"").translate(PIECE_BYTES)
                size += len(text)
                pieces = [piece.strip(b" ") for piece in text.split(b"\n")]
                plain = [piece and piece.count(b" ") < SHORT_PIECE and b"  " not in piece for piece in pieces]
                found.update(zip(compress(pieces, plain), repeat(0)))  # already one chunk each
                for piece, done in zip(pieces, plain):
                    if piece and not done:
                        found.update(chunks_of([word for word in piece.split(b" ") if word]))
                if size > BLOCK_BYTES:
                    yield from rows(uses)
                    uses, size = {}, 0
            yield from rows(uses)

    def rows(uses: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for group, found in uses.items():
            if found:
                in_order = sorted(found)  # neighbours share beginnings and compress well
                chunks, shared = zip(*in_order)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group] * len(chunks)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(shared, pa.int32()),
                     pa.array(map(found.__getitem__, in_order), pa.int64())], ["grp", "chunk", "shared", "uses"])

    texts = documents.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("grp"),
                             F.col(text_column).cast("string").alias("text"))
    return (texts.mapInArrow(parse, "grp string, chunk string, shared int, uses long").repartition("grp", "chunk", "shared")
            .groupBy("grp", "chunk", "shared").agg(F.sum("uses").alias("uses")))


def _hash(group: str, words: list[str]) -> int:
    """Hash of a phrase. That of a longer one follows from the hashes of its beginning and its last word."""
    seed = xxhash.xxh32_intdigest(group)
    return reduce(lambda value, word: (value * HASH_FACTOR + xxhash.xxh64_intdigest(word, seed)) % (1 << 64), words, 0)


def _marks(frequent: DataFrame) -> Broadcast:
    """One bit for the hash of each frequent phrase, in a table of 64 MB at most. Two may share a bit, which only adds work."""
    known = frequent.count()
    size = min(max(1 << (16 * known).bit_length(), MARK_BITS[0]), MARK_BITS[1])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hash(group, phrase.split(" ")) % size for group, phrase in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["bit"])

    rows = (frequent.select("grp", "phrase").mapInArrow(bits, "bit long")
            .groupBy(F.floor(F.col("bit") / 32768).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).toLocalIterator())
    table = np.zeros(size // 8, np.uint8)
    for row in rows:
        table[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(table)


def _count_block(group: str, chunks: pa.Array, shared: np.ndarray, uses: np.ndarray, lengths: list[int],
                 marks: list[Broadcast]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of the given lengths in some distinct chunks, with their weighted counts.

    Only phrases are counted whose shorter parts are all marked as frequent, where marks are given: others can't be.
    """
    lists = pc.split_pattern(chunks, " ")
    edges = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    # phrases leave in the order of their words, so that neighbours share beginnings and compress well
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    words, word = encoded.dictionary.take(pa.array(order)), np.argsort(order)[encoded.indices.to_numpy()]
    row = np.repeat(np.arange(len(chunks)), np.diff(edges))
    of_word = np.array([_hash(group, [text]) for text in words.to_pylist()], np.uint64)
    at, name, first, hashes = np.arange(len(word)), word, np.unique(word, return_index=True)[1], of_word
    for size in range(1, max(lengths) + 1):
        if size > 1:
            follows = (at[:-1] + 1 == at[1:]) & (at[:-1] + size <= edges[row[at[:-1]] + 1])
            at, name = at[:-1][follows], name[:-1][follows]
            pairs, first, name = np.unique(name * len(words) + word[at + size - 1], return_index=True, return_inverse=True)
            before, last = np.divmod(pairs, len(words))
            hashes = hashes[before] * np.uint64(HASH_FACTOR) + of_word[last]
        if size in lengths:
            own = at < (edges[1:] - shared)[row[at]]
            times = np.zeros(len(first), np.int64)
            np.add.at(times, name[own], uses[row[at[own]]])
            counted = times > 0  # the others start in the next chunk
            spelled = [words.take(pa.array(word[at[first[counted]] + i])) for i in range(size)]
            yield pc.binary_join_element_wise(*spelled, " "), times[counted]
        if size <= len(marks):
            table = marks[size - 1].value
            bit = (hashes & np.uint64(8 * len(table) - 1)).astype(np.int64)
            known = (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)[name]
            at, name = at[known], name[known]


def count_phrases(chunks: DataFrame, lengths: list[int], least: int, marks: list[Broadcast]) -> DataFrame:
    """Phrases of some lengths that occur at least ``least`` times: ``grp, phrase, words, times``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        some, size = [], 0
        for batch in batches:
            some.append(batch)
            size += batch.column(1).nbytes
            if size > BLOCK_BYTES:
                yield pa.Table.from_batches(some)
                some, size = [], 0
        if some:
            yield pa.Table.from_batches(some)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for group in pc.unique(block["grp"]).to_pylist():
                of_group = block.filter(pc.equal(block["grp"], group)).combine_chunks()
                for phrases, times in _count_block(group, of_group["chunk"].combine_chunks(), of_group["shared"].to_numpy(),
                                                   of_group["uses"].to_numpy(), lengths, marks):
                    yield pa.RecordBatch.from_arrays([pa.array([group] * len(times), pa.string()), phrases, pa.array(times)],
                                                     ["grp", "phrase", "times"])

    # each block sends a phrase once, so the rows are dealt first and summed only there
    return (chunks.mapInArrow(count, "grp string, phrase string, times long").repartition("grp", "phrase").groupBy("grp", "phrase")
            .agg(F.sum("times").alias("times")).where(F.col("times") >= least)
            .withColumn("words", F.size(F.split("phrase", " "))))


def _part(first: Column, last: Column) -> Column:
    return F.array_join(F.slice("_words", first, last - first + 1), " ")


def _score_cuts(frequent: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase of several words: ``grp, phrase, words, a, cut``."""
    cuts = (frequent.where("words > 1").withColumn("_words", F.split("phrase", " "))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("grp", "phrase", "words", F.col("times").alias("a"), "k",
                    _part(F.lit(1), F.col("k")).alias("_left"), _part(F.col("k") + 1, F.col("words")).alias("_right")))
    for side, name in (("_left", "l"), ("_right", "r")):
        known = frequent.select(F.col("grp").alias("_grp"), F.col("phrase").alias("_part"), F.col("times").alias(name))
        cuts = cuts.join(known, (F.col("grp") == F.col("_grp")) & (F.col(side) == F.col("_part"))).drop("_grp", "_part", side)
    score = F.expr("(CAST(2000000 AS DECIMAL(18, 0)) * CAST(a AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    return cuts.groupBy("grp", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _within_longer(frequent: DataFrame) -> DataFrame:
    """The count of the most frequent longer phrase that holds each phrase: ``_grp, _inner, _longer``."""
    parts = reduce(DataFrame.unionByName, [
        frequent.where(F.col("words") > size).withColumn("_words", F.split("phrase", " "))
        .withColumn("_first", F.explode(F.sequence(F.lit(1), F.col("words") - (size - 1))))
        .select(F.col("grp").alias("_grp"), _part(F.col("_first"), F.col("_first") + (size - 1)).alias("_inner"), "times")
        for size in range(2, LONGEST)])
    return parts.groupBy("_grp", "_inner").agg(F.max("times").alias("_longer"))


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, text_column: str = "text",
                 group_column: str = "lang") -> DataFrame:
    """The strongest phrases of two to four words of each group: ``<group>, rank, phrase, a, l, r, n, score``.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the group. The score
    is 2,000,000 times a / (l + r), rounded down. Phrases don't reach over punctuation or line ends. One that mostly
    (four times in five) occurs inside a longer phrase gives way to it. Texts are used whole; a null group is ``und``,
    null and empty texts have no words, and repeated rows count each time.
    """
    ship_package(documents.sparkSession)
    chunks = checkpoint_reliably(parse_chunks(documents, text_column, group_column))
    levels, marks = [], []
    for lengths in ([1], [2], list(range(3, LONGEST + 1))):  # few phrases of three words are left to count
        levels.append(checkpoint_reliably(count_phrases(chunks, lengths, least, marks)))
        if lengths[-1] < LONGEST:
            marks.append(_marks(levels[-1]))
    frequent = reduce(DataFrame.unionByName, levels)
    own_words = F.size(F.split("chunk", " ")) - F.col("shared")
    sizes = chunks.groupBy(F.col("grp").alias("_grp")).agg(F.sum(own_words * F.col("uses")).alias("n"))
    scored, longer = _score_cuts(frequent), _within_longer(frequent)
    kept = (scored.join(longer, (scored["grp"] == longer["_grp"]) & (scored["phrase"] == longer["_inner"]), "left")
            .where("_longer IS NULL OR 5 * CAST(_longer AS DECIMAL(19, 0)) < 4 * CAST(a AS DECIMAL(19, 0))")
            .select("grp", "phrase", "a", "cut.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each of many parts first, so that no task sorts all phrases of a group
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = (kept.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("grp", "_part").orderBy(*order)))
            .where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
            .where(F.col("rank") <= top))
    return best.join(sizes, F.col("grp") == F.col("_grp")).select(
        F.col("grp").alias(group_column), F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
