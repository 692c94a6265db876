"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of their letter n-grams (one to three letters,
hashed to a fixed number of dimensions).  Each language is described by a
few cluster centroids, since prose, lists and shouting differ within one
language.  A text gets the language of the centroid with the highest cosine.
A text much farther from every centroid than nearly all labelled texts of its
length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.llm.sampling import crc_remainder, labelled_texts
from launchbay.llm.text_hashing import slabs
from launchbay.session import read_table

UNDETERMINED = "und"
DIMENSIONS = 4096
TRAINING_TEXTS = 500
CENTROIDS = 4
CALIBRATION_TEXTS = 400


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(texts: list[str], is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Damped counts of hashed letter n-grams per text, and each text's number of letters."""
    lowered = [t.lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, lowered), np.int64, len(texts)))
    letter = is_letter[points]
    letters = np.bincount(owner[letter], minlength=len(texts))
    kept = letter | np.concatenate([[False], letter[:-1]])  # one gap after each word
    chars, owner = np.where(letter, points, 0)[kept], owner[kept]
    counts = np.zeros(len(texts) * DIMENSIONS)
    gram = np.zeros(len(chars), np.uint32)
    for n in range(3):
        gram = gram[: len(chars) - n] * np.uint32(0x01000193) + chars[n:] + np.uint32(n)
        whole = owner[: len(gram)] == owner[n:]
        bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount(owner[: len(gram)][whole] * DIMENSIONS + bucket[whole], minlength=len(counts))
    return np.log1p(counts).reshape(len(texts), DIMENSIONS).astype(np.float32), letters


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; empty rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([unit(vectors[nearest == i].mean(axis=0, keepdims=True)) if (nearest == i).any()
                             else centres[i : i + 1] for i in range(len(centres))])
    return centres


@dataclass
class LanguageModel:
    """Centroids with their languages, and the least similarity accepted per text length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and cosine of each vector's nearest centroid."""
        likeness = unit(counts * self.idf) @ self.centroids.T
        best = likeness.argmax(axis=1)
        return best, np.clip(likeness[np.arange(len(best)), best], 0, 1)


def length_class(letters: np.ndarray) -> np.ndarray:
    """Class of texts with similar numbers of letters: doubling sizes, 31 at most."""
    return np.minimum(np.log2(letters + 1).astype(int), 31)


def least_likeness(likeness: np.ndarray, size_of: np.ndarray, slack: float) -> np.ndarray:
    """Least accepted similarity per length class: ``slack`` times the lowest half percent of known texts.

    A length with few texts borrows from those around it.  Texts under 63
    letters may be half as similar, since a few words say little.
    """
    floors = np.zeros(32)
    for size in range(32 if len(likeness) else 0):
        distance = np.abs(size_of - size)
        reach = np.sort(distance)[min(CALIBRATION_TEXTS, len(distance)) - 1]
        floors[size] = slack * np.quantile(likeness[distance <= reach], 0.005) * (0.5 if size < 6 else 1)
    return floors


def fit_languages(texts: list[str], languages: list[str], slack: float = 0.7) -> LanguageModel:
    """Learn the centroids from four fifths of the labelled texts, and the least similarities from the rest.

    ``slack`` is the share of the similarity of unlike but known texts of a
    length below which a text is rejected.
    """
    is_letter = letter_table()
    parts = [ngram_counts(run, is_letter) for _, run in slabs(texts)]
    if not parts:
        return LanguageModel(np.ones(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32),
                             [UNDETERMINED], np.zeros(32))
    counts, letters = np.vstack([c for c, _ in parts]), np.concatenate([n for _, n in parts])
    aside = (pd.Series(languages).groupby(languages).cumcount() % 5 == 4).to_numpy()
    taught, labels = counts[~aside], np.array(languages)[~aside]
    idf = np.log((1 + len(taught)) / (1 + (taught > 0).sum(axis=0))).astype(np.float32) + 0.1
    vectors = unit(taught * idf)
    centres = {name: cluster(vectors[labels == name], CENTROIDS) for name in sorted(set(languages))}
    model = LanguageModel(idf, np.vstack(list(centres.values())).astype(np.float32),
                          [name for name, c in centres.items() for _ in c], np.zeros(32))
    known = aside & (letters > 0)
    model.floors = least_likeness(model.nearest(counts[known])[1], length_class(letters[known]), slack)
    return model


def identify(model: LanguageModel, text: Column) -> Column:
    """``struct(lang, score, rejected)`` of a text column.

    A text that is null or has no letter gets ``und``, score 0, and is
    rejected.  The score is the cosine with the nearest centroid.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        is_letter, names = letter_table(), np.array(model.languages, object)
        for batch in batches:
            out = []
            for _, run in slabs(batch):
                counts, letters = ngram_counts(run, is_letter)
                best, score = model.nearest(counts)
                known = letters > 0
                out.append(pd.DataFrame({
                    "lang": np.where(known, names[best], UNDETERMINED),
                    "score": np.where(known, score, 0.0).astype(float),
                    "rejected": ~known | (score < model.floors[length_class(letters)]),
                }))
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame(
                {"lang": pd.Series(dtype=object), "score": pd.Series(dtype=float), "rejected": pd.Series(dtype=bool)})

    return udf(text)


def train_on(documents: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit on at most ``per_language`` labelled documents of each language outside the held-out fold."""
    taught = documents.where((crc_remainder("doc_id", 4) != 2) & F.col("text").isNotNull())
    rows = labelled_texts(taught, taught, "doc_id", "lang", per_language)
    return fit_languages([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with the fold it belongs to.

    The label, the source and the id are never inputs of a prediction.
    Repeated documents get equal answers; an empty table gives no rows.
    """
    documents = read_table(spark, base_dir, "documents")
    found = identify(train_on(documents), F.col("text"))
    return documents.select("doc_id", (crc_remainder("doc_id", 4) == 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
