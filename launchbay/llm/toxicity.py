"""Toxicity scores from a factorization machine over hashed terms.

A term is a word or a word's beginning, so inflected insults share weight.
The machine adds to each term's own weight a learned interaction of every
pair of terms present, which catches insults that only hurt beside a group's
name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.llm.sampling import crc_remainder, labelled_texts
from launchbay.llm.text_hashing import hash_words, slabs
from launchbay.session import read_table

BUCKET_BITS = 20
BEGINNINGS = (5, 6, 7, 8)  # bytes
TRAINING_TEXTS = 3000
# Chi-square from which a term, or the company of two terms, goes with the label.
TELLING = 12.0
TELLING_PAIR = 40.0
# The commonest terms of the sample, among which telling pairs are searched.
PAIRED_TERMS = 2048
FACTORS = 4


def present_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text position and bucket of every distinct hashed term of every text."""
    words, ends, *cuts = hash_words(texts, BEGINNINGS)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)).astype(np.int64)
    pairs = [(owner << BUCKET_BITS) | (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for h in (words, *cuts)]
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Bias, one weight and one factor vector for each known term."""

    column: np.ndarray  # bucket -> position of the term, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        owner, bucket = present_terms(texts)
        term = self.column[bucket]
        owner, term = owner[term >= 0], term[term >= 0]
        x = np.zeros((len(texts), len(self.weights)), np.float32)
        x[owner, term] = 1
        return sigmoid(margin(x, self.bias, self.weights, self.factors))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def margin(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Log-odds: bias, weights of the terms present, and interactions of all their pairs."""
    return bias + x @ weights + 0.5 * ((x @ factors) ** 2 - x @ factors**2).sum(axis=1)


def telling_terms(owner: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets whose presence goes with the label, alone or together with another's."""
    n, size = len(toxic), 1 << BUCKET_BITS
    seen = np.bincount(bucket, minlength=size)
    bad = np.bincount(bucket[toxic[owner] == 1], minlength=size)
    rate = toxic.mean()
    spread = np.maximum(seen * rate * (1 - rate) * (1 - seen / n), 1e-9)
    alone = np.flatnonzero((seen >= 3) & ((bad - seen * rate) ** 2 >= TELLING * spread))
    common = np.argsort(-seen, kind="stable")[:PAIRED_TERMS]
    return np.union1d(alone, common[telling_company(owner, bucket, toxic, common)])


def telling_company(owner: np.ndarray, bucket: np.ndarray, toxic: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which of the ``common`` terms make another clearly more, or clearly less, toxic than either is alone."""
    column = np.full(1 << BUCKET_BITS, -1, np.int32)
    column[common] = np.arange(len(common))
    term = column[bucket]
    x = np.zeros((len(toxic), len(common)), np.float32)
    x[owner[term >= 0], term[term >= 0]] = 1
    both, bad = x.T @ x, x.T @ (x * toxic[:, None])
    alone = np.diag(bad) / np.maximum(np.diag(both), 1)
    high, low = np.maximum(alone[:, None], alone), np.minimum(alone[:, None], alone)
    expected = both * np.clip(np.clip(bad / np.maximum(both, 1), low, high), 0.02, 0.98)
    spread = np.maximum(expected * (1 - expected / np.maximum(both, 1)), 1e-9)
    return ((both >= 3) & ((bad - expected) ** 2 >= TELLING_PAIR * spread)).any(axis=1)


def fit_toxicity(texts: list[str], toxic: list[int], base_rate: float | None = None,
                 steps: int = 400) -> FactorizationMachine:
    """Train by gradient descent on labelled texts.

    ``base_rate`` is the share of toxic texts in the population, when the
    sample was drawn with another; scores are shifted to it.
    """
    y = np.array(toxic, np.float32)
    column = np.full(1 << BUCKET_BITS, -1, np.int32)
    rate = float(np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    base = float(np.clip(rate if base_rate is None else base_rate, 1e-3, 1 - 1e-3))
    shift = np.log(base / (1 - base)) - np.log(rate / (1 - rate))
    parts = [(first + o, b) for first, run in slabs(texts) for o, b in [present_terms(run)]]
    if not parts or y.min() == y.max():
        return FactorizationMachine(column, float(np.log(base / (1 - base))), np.zeros(0, np.float32),
                                    np.zeros((0, FACTORS), np.float32))
    owner, bucket = (np.concatenate(p) for p in zip(*parts, strict=True))
    terms = telling_terms(owner, bucket, y)
    column[terms] = np.arange(len(terms))
    term = column[bucket]
    x = np.zeros((len(texts), len(terms)), np.float32)
    x[owner[term >= 0], term[term >= 0]] = 1
    rng = np.random.default_rng(0)
    params = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS))]
    params = [p.astype(np.float32) for p in params]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        bias, w, v = params
        error = (sigmoid(margin(x, bias[0], w, v)) - y) / len(y)
        pull = x.T @ error
        grads = [error.sum(keepdims=True), pull + 1e-4 * w,
                 x.T @ (error[:, None] * (x @ v)) - v * pull[:, None] + 1e-3 * v]
        for i, g in enumerate(grads):  # Adam
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            params[i] = params[i] - 0.05 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(column, float(params[0][0] + shift), params[1], params[2])


def toxicity_score(model: FactorizationMachine, text: Column) -> Column:
    """Probability that a text column is toxic; null and empty texts get the score of no terms."""

    @F.pandas_udf("double")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(model.score(run) for _, run in slabs(batch))]))

    return udf(text)


def train_on(documents: DataFrame, labels: DataFrame, per_label: int = TRAINING_TEXTS) -> FactorizationMachine:
    """Fit on at most ``per_label`` toxic and as many clean documents outside the held-out fold."""
    taught = labels.where((crc_remainder("doc_id", 5) != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    rows = labelled_texts(documents, taught, "doc_id", "toxic", per_label)
    rate = taught.agg(F.avg("toxic")).first()[0]
    return fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows], rate)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fold it belongs to.

    Language, source, id and the labels themselves are never inputs of a
    score.  Null and empty texts are scored as texts without terms.
    """
    documents = read_table(spark, base_dir, "documents")
    model = train_on(documents, read_table(spark, base_dir, "labels"))
    return documents.select(
        "doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
