"""Score texts for toxicity with a weighted lexicon that is learned from labelled documents.

Texts are folded first, so that look-alike letters and digits in place of letters do not hide a word.
One automaton finds all terms of a text, phrases that mark harmless uses cancel the terms inside
them, and the evidence is weighed against the length of the text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.llm import ship_package
from scorewise.session import ensure_checkpoint_dir

STEM_CHARS = (4, 5, 6, 7)
LEAST_CERTAIN_WEIGHT = 1.0


def folding_table() -> dict[int, str]:
    """Letters without accents, look-alikes as Latin letters, digits as the letters they stand for, signs as blanks."""
    table = {code: unicodedata.normalize("NFD", chr(code))[0] for code in range(0xC0, 0x180)}
    table |= {code: " " for code in range(128) if not chr(code).isalnum()}
    for written, meant in (("аеорсухіјѕкмтвн", "aeopcyxijskmtbh"),  # Cyrillic
                           ("αονρτυικε", "aovptuike"),  # Greek
                           ("0134578@$", "oieastbas")):
        table |= dict(zip(map(ord, written), meant))
    return table


FOLDING = folding_table()


def fold(text: str | None) -> str:
    """Folded words between single blanks, with one blank at either end."""
    return f" {' '.join((text or '').lower().translate(FOLDING).split())} "


def terms_of(folded: str) -> Iterator[tuple[str, str]]:
    """Each word as a closed term and its stems, with the word before it."""
    before = ""
    for word in folded.split():
        yield f" {word} ", before
        for size in STEM_CHARS:
            if len(word) > size:
                yield f" {word[:size]}", before
        before = word


@dataclass
class ToxicityModel:
    """Weights of terms (``" word "`` or ``" stem"``), phrases that cancel them, and the calibration.

    The log-odds of toxicity are a constant, a factor for the evidence, and one for the evidence by length.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    calibration: tuple[float, ...] = (-3.0, 0.0, 3.0)


class Scorer:
    """Applies a model to texts."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._terms = ahocorasick.Automaton()
        for term in {*model.weights, *model.exceptions}:
            self._terms.add_word(term, term)
        if len(self._terms):
            self._terms.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Weight of the heaviest term at each place where a word begins, without cancelled ones."""
        found: dict[int, float] = {}
        harmless = []
        for end, term in (self._terms.iter(folded) if len(self._terms) else ()):
            begin = end + 1 - len(term)
            if term in self._model.exceptions:
                harmless.append((begin, end))
            if term in self._model.weights:
                found[begin] = max(found.get(begin, 0.0), self._model.weights[term])
        harmless.sort()
        at = cancelled_to = 0
        kept = {}
        for place in sorted(found):
            while at < len(harmless) and harmless[at][0] <= place:
                cancelled_to = max(cancelled_to, harmless[at][1])
                at += 1
            if place >= cancelled_to:
                kept[place] = found[place]
        return kept

    def evidence(self, folded: str) -> tuple[float, float]:
        """Summed weight, and summed weight for the length of the text, on scales that flatten out."""
        total = sum(self.hits(folded).values())
        return float(np.log1p(total)), total / (1.0 + np.log1p(folded.count(" ")))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        features = np.array([(1.0, *self.evidence(fold(text))) for text in texts]).reshape(-1, 3)
        return 1.0 / (1.0 + np.exp(-features @ np.array(self._model.calibration)))


def choose_terms(toxic_holders: dict[str, int], clean_holders: dict[str, int], toxic: int, clean: int,
                 most: int) -> dict[str, float]:
    """Log-odds weights of terms that are surely commoner in toxic texts, without ones that others explain.

    The heaviest come first and of similar ones the shortest; a stem is left out if heavier words that begin
    with it make up most of its uses.
    """
    weights = {}
    for term, holders in toxic_holders.items():
        others = clean_holders.get(term, 0)
        weight = np.log((holders + 0.5) / (toxic + 1)) - np.log((others + 0.5) / (clean + 1))
        if weight - 2 * np.sqrt(1 / (holders + 0.5) + 1 / (others + 0.5)) > LEAST_CERTAIN_WEIGHT:
            weights[term] = float(weight)
    chosen: dict[str, float] = {}
    explained: dict[str, int] = {}
    for term in sorted(weights, key=lambda t: (-round(weights[t]), len(t), t)):
        stems = [term[:size + 1] for size in STEM_CHARS if size + 1 < len(term)]
        if chosen.keys().isdisjoint(stems) and explained.get(term, 0) < 0.7 * toxic_holders[term] and len(chosen) < most:
            chosen[term] = weights[term]
            for stem in stems:
                explained[stem] = explained.get(stem, 0) + toxic_holders[term]
    return chosen


def _logistic(features: np.ndarray, label: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge, by Newton's method with shortened steps."""
    ridge = np.array([1e-3, 0.05, 0.05])

    def loss(factors: np.ndarray) -> float:
        odds = features @ factors
        return float(np.sum(np.logaddexp(0, odds) - label * odds) + ridge @ factors ** 2 / 2)

    factors = np.zeros(3)
    for _ in range(50):
        chance = 1.0 / (1.0 + np.exp(-features @ factors))
        slope = features.T @ (label - chance) - ridge * factors
        step = np.linalg.solve((features * (chance * (1 - chance))[:, None]).T @ features + np.diag(ridge), slope)
        while loss(factors + step) > loss(factors) and np.abs(step).max() > 1e-9:
            step /= 2
        factors = factors + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(factors.tolist())


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", rows: int = 20_000, terms: int = 20_000) -> ToxicityModel:
    """Learn the lexicon, its exceptions and the calibration from the texts of at most ``rows`` labels.

    Labels are 0 or 1; other rows are left out. Without both labels the model knows no terms and gives every
    text the share of toxic rows. A term counts at most once per word that comes before it, so that copies of
    one toxic text do not make its harmless words suspicious. At most ``terms`` terms are kept.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_labelled"), F.col(label_column).cast("int").alias("label")).orderBy(
        F.xxhash64("_labelled"), "_labelled").limit(rows)
    texts = (documents.join(F.broadcast(chosen), documents[id_column] == F.col("_labelled"))
             .select("label", F.col(text_column).cast("string").alias("text")).checkpoint())
    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1.0)
        return ToxicityModel({}, calibration=(float(np.log(share / (1 - share))), 0.0, 0.0))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], int] = {}
            for text in batch.column(0).to_pylist():
                held = set()
                for pair in terms_of(fold(text)):
                    found[pair] = found.get(pair, 0) + (pair[0] not in held)
                    held.add(pair[0])
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([b for _, b in found], pa.string()),
                                              pa.array(found.values(), pa.int64())], ["term", "before", "texts"])

    common = dict((texts.where("label = 1").select("text").mapInArrow(contexts, "term string, before string, texts long")
                   .groupBy("term", "before").agg(F.sum("texts").alias("texts"))
                   .groupBy("term").agg(F.least(F.sum("texts"), F.count("*")).alias("times"))
                   .where(F.col("times") >= max(3, toxic // 200)).orderBy(F.desc("times"), "term").limit(5 * terms)).collect())

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term for text in batch.column(0).to_pylist() for term in common.keys() & {t for t, _ in terms_of(fold(text))}]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["term"])

    harmless = dict(texts.where("label = 0").select("text").mapInArrow(holders, "term string").groupBy("term").count().collect())
    weights = choose_terms(common, harmless, toxic, clean, terms)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(ToxicityModel(weights))
        for batch in batches:
            found = []
            for label, text in zip(batch.column(0).to_pylist(), map(fold, batch.column(1).to_pylist())):
                near = set()
                for begin in scorer.hits(text):
                    stop = text.index(" ", begin + 1)
                    near.add(text[text.rfind(" ", 0, begin) if begin else 0:stop + 1])
                    near.add(text[begin:text.find(" ", stop + 1) + 1 or len(text)])
                found += [(label, phrase) for phrase in near if phrase.count(" ") == 3]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int32()),
                                              pa.array([x for _, x in found], pa.string())], ["label", "phrase"])

    seen = texts.mapInArrow(phrases, "label int, phrase string").groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all"))
    exceptions = frozenset(row[0] for row in seen.where("toxic = 0 and all >= 3").orderBy(F.desc("all"), "phrase")
                           .limit(terms).select("phrase").collect())
    model = ToxicityModel(weights, exceptions)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.evidence(fold(text)) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[i] for x in found], pa.float64()) for i in (0, 1))],
                                             ["label", "total", "relative"])

    known = texts.mapInArrow(weigh, "label int, total double, relative double").toPandas().to_numpy()
    model.calibration = _logistic(np.column_stack((np.ones(len(known)), known[:, 1:])), known[:, 0])
    return model


def toxicity_scores(documents: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """Documents with a ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on), replacing such columns.

    Whole texts are scored; null and empty ones have no evidence and get the same low score.
    """
    ship_package(documents.sparkSession)
    names = [c for c in documents.columns if c not in ("score", "predicted")]
    place = names.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = np.concatenate([scorer.scores(batch.column(place).slice(i, 500).to_pylist())
                                     for i in range(0, max(batch.num_rows, 1), 500)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             [*names, "score", "predicted"])

    documents = documents.select(names).withColumn(text_column, F.col(text_column).cast("string"))
    schema = documents.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return documents.mapInArrow(score, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2
