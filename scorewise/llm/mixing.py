"""Mix documents to target shares of domains, with soft membership.

A classifier learned from a labelled table says how likely each document belongs to each domain. Every
document then gets a rate, the expected number of times it is used, so that the expected token totals of
the domains meet their targets: a least-squares fit with rates of zero or more. Each step of the projected
gradient needs only the totals over all documents, and a document's rate follows from the few steps.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewise.llm import ship_package, tokens
from scorewise.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FEATURES = 2048
LEAST_TEXTS = 50


def text_features(texts: list[bytes]) -> np.ndarray:
    """Hashed pairs of neighbouring bytes, as square roots of their shares."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        for begin in range(0, len(text), 1 << 20):
            raw = np.frombuffer(text[begin:begin + (1 << 20) + 1], np.uint8).astype(np.int32)
            out[row] += np.bincount((raw[:-1] * 263 + raw[1:]) % FEATURES, minlength=FEATURES)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


class DomainClassifier:
    """Softmax regression over text features."""

    def __init__(self, domains: list[str], factors: np.ndarray, prior: np.ndarray):
        self.domains, self._factors, self._prior = domains, factors.astype(np.float32), prior

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        odds = (features @ self._factors).astype(np.float64) + self._prior
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def fit_domains(labelled: DataFrame, text_column: str = "text", domain_column: str = "domain", rows: int = 5000,
                passes: int = 300) -> DomainClassifier:
    """Learn all domains of a labelled table; rows without a domain are left out.

    The domains and their shares come from all rows. Texts are learned from a sample of about ``rows``, drawn
    evenly from the domains, with ``LEAST_TEXTS`` of each domain at least, or all it has.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col(domain_column).isNotNull()).select(
        F.col(text_column).cast("string").alias("text"), F.col(domain_column).cast("string").alias("domain"))
    counts = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains = sorted(counts) or ["all"]
    texts = max(LEAST_TEXTS, rows // len(domains))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in text_features(texts)], pa.binary()), batch.column(1)],
                                             ["features", "domain"])

    sample = known.sampleBy("domain", {domain: min(1.0, texts / count) for domain, count in counts.items()}, 3).mapInArrow(
        features, "features binary, domain string").toPandas()
    number = {domain: i for i, domain in enumerate(domains)}
    label = np.array([number[x] for x in sample["domain"]], np.int64)
    share = np.log((np.bincount(label, minlength=len(domains)) + 0.5) / (len(label) + 0.5 * len(domains)))
    total = np.array([counts.get(domain, 1) for domain in domains], float)
    prior = np.log(total / total.sum())
    model = DomainClassifier(domains, np.zeros((FEATURES, len(domains))), prior)
    if len(label):
        inputs = np.stack([np.frombuffer(x, np.float32) for x in sample["features"]])
        wanted, factors, ahead = np.eye(len(domains))[label], np.zeros((FEATURES, len(domains))), np.zeros((FEATURES, len(domains)))
        for step in range(passes):
            model = DomainClassifier(domains, ahead, share)
            slope = inputs.T @ (wanted - model.posteriors(inputs)).astype(np.float32) / len(label) - 1e-5 * ahead
            previous, factors = factors, ahead + 2.0 * slope
            ahead = factors + step / (step + 3) * (factors - previous)
        model = DomainClassifier(domains, factors, prior)
    return model


def memberships(documents: DataFrame, model: DomainClassifier, id_column: str, text_column: str, tokenizer: str) -> DataFrame:
    """``id, tokens, posterior`` of every document; tokens are those of the tokenizer, and an empty text has none."""
    documents.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            counts = tokens.count_tokens(whole.column(1), SparkFiles.get(name))
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), counts.slice(begin, 500),
                     pa.array(model.posteriors(text_features(texts)).tolist(), pa.list_(pa.float64()))], ["id", "tokens", "posterior"])

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string")).mapInArrow(
        classify, "id long, tokens long, posterior array<double>")


def rate_after(steps: list[np.ndarray]) -> Column:
    """Rate of a document after the projected steps, from 1 on; no step takes it below zero."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(moves, F.lit(1.0), lambda rate, move: F.greatest(F.lit(0.0), rate + F.aggregate(
        F.zip_with("posterior", move, lambda p, x: p * x), F.lit(0.0), lambda total, x: total + x)))


def domain_totals(members: DataFrame, domains: int, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens of each domain after the steps, and the spread of the documents that still have a rate."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, spread = np.zeros(domains), np.zeros((domains, domains))
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                size, rate = (part.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (0, 2))
                posterior = part.column(1).flatten().to_numpy().reshape(-1, domains)
                weighted = posterior * size[:, None]
                total += rate @ weighted
                spread += posterior[rate > 0].T @ weighted[rate > 0]
        values = np.concatenate((total, spread.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    rows = (members.select("tokens", "posterior", rate_after(steps).alias("rate")).mapInArrow(add, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    values = np.zeros(domains + domains ** 2)
    values[rows["place"].to_numpy(np.int64)] = rows["value"].to_numpy(float)
    return values[:domains], values[domains:].reshape(domains, domains)


def fit_rates(members: DataFrame, domains: int, targets: np.ndarray | None, temper: float, most_steps: int = 30) -> list[np.ndarray]:
    """Steps of the projected gradient that bring the expected totals of the domains to their targets.

    Steps are scaled by the spread of the documents that still have a rate, and halved if they overshoot.
    A warning tells by how much targets are missed that no rates of zero or more were found to meet.
    """
    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return domain_totals(members, domains, steps)

    now, spread = totals([])
    if now.sum() == 0:
        return []
    weights = (now / now.sum()) ** temper if targets is None else targets
    weights = weights / weights.sum()
    reachable = weights > 0
    wanted = weights * 1.01 * (now[reachable] / weights[reachable]).max()
    steps: list[np.ndarray] = []
    length = 1.0
    for _ in range(most_steps):
        miss = wanted - now
        if np.abs(miss).max() <= 1e-6 * wanted.sum():
            break
        step = length * np.linalg.solve(spread + 1e-9 * np.trace(spread) * np.eye(domains), miss)
        then, then_spread = totals([*steps, step])
        if np.linalg.norm(wanted - then) < np.linalg.norm(miss):
            steps.append(step)
            now, spread, length = then, then_spread, min(1.0, 2 * length)
        elif (length := length / 2) < 1e-3:
            break
    missed = np.abs(wanted - now).max() / wanted.sum()
    if missed > 1e-3:
        log.warning("a domain's share of tokens misses its target by %.2f %% of all tokens", 100 * missed)
    return steps


def mixing_rates(documents: DataFrame, model: DomainClassifier, id_column: str = "doc_id", text_column: str = "text",
                 targets: dict[str, float] | None = None, temper: float = 0.7, tokenizer: str | None = None) -> DataFrame:
    """Rate of every document: ``id_column, tokens, domain, posterior, rate``.

    ``targets`` gives each domain of the model its share of tokens, none to those it leaves out, and must not name
    others; without it, shares are the present ones to the power ``temper``, which lifts small domains. The total is
    the smallest that takes tokens from no domain with a target above zero, and one per cent more. Tokens are
    counted with the vocabulary file ``tokenizer``, by default the one that token ids are written with. Empty texts
    have no tokens and the rate of a document of average domains; null ids and repeated rows get rates like any
    other row.
    """
    if unknown := sorted(set(targets or ()) - set(model.domains)):
        raise ValueError(f"the model does not know these target domains: {', '.join(unknown)}")
    ship_package(documents.sparkSession)
    ensure_checkpoint_dir(documents.sparkSession)
    members = memberships(documents, model, id_column, text_column, tokenizer or tokens.tokenizer_file()).checkpoint()
    wanted = None if targets is None else np.array([targets.get(domain, 0.0) for domain in model.domains])
    steps = fit_rates(members, len(model.domains), wanted, temper)
    names = F.array(*[F.lit(domain) for domain in model.domains])
    return members.select(F.col("id").alias(id_column), "tokens",
                          names[F.array_position("posterior", F.array_max("posterior")).cast("int") - 1].alias("domain"),
                          "posterior", rate_after(steps).alias("rate"))


def copies_for(rate: Column, *key: str) -> Column:
    """Whole number of uses whose mean is the rate, always the same for one key."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), *key), F.lit(1 << 32)) / float(1 << 32)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")
