"""Find test items leaked into training documents.

Test items form an inverted index with BM25 impacts, scaled so that an item's
own text scores 1.  Every passage of every training document is a query.
Terms carry the highest impact they have anywhere and within each block of
items; a passage, and then a block, whose bounds sum to less than the
threshold is skipped.  What remains is scored in full, and items above the
threshold are verified: most five-word shingles of both the question and the
answer (the item's last sentence) must appear in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.llm.text_hashing import hash_shingles, hash_words, slabs
from launchbay.session import read_table

ITEMS_PER_INDEX = 5000
BLOCK_ITEMS = 32
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
LEAST_WORDS = 5
K1, B = 1.2, 0.75

MATCH_FIELDS = ("item_id", "score", "question_overlap", "answer_overlap")


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given ranges, and the range each position is from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(source)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes), source


@dataclass
class ItemIndex:
    """Postings sorted by term, then item; runs of one term's postings within a block share a bound."""

    ids: np.ndarray
    shingles: list[tuple[np.ndarray, np.ndarray]]  # of each item's question and answer
    passage: int  # words in half a passage: no item is longer
    terms: np.ndarray
    term_bound: np.ndarray
    term_runs: np.ndarray
    run_block: np.ndarray
    run_bound: np.ndarray
    run_postings: np.ndarray
    items: np.ndarray
    impacts: np.ndarray

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Position of each word among the terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def search(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """Text position, item position, score and overlaps of every verified match."""
        n_halves = np.maximum(-(-np.diff(ends, prepend=0) // self.passage), 1)
        half, text = ranges(np.zeros(len(ends), np.int64), n_halves)
        starts = np.concatenate([[0], ends[:-1]])[text] + half * self.passage
        stops = np.minimum(starts + 2 * self.passage, ends[text])
        used = (half == 0) | (half < n_halves[text] - 1)  # the last half is part of the passage before it
        text, starts, stops = text[used], starts[used], stops[used]

        term = self.lookup(words)
        bounds = np.concatenate([[0.0], np.cumsum(np.where(term >= 0, self.term_bound[term], 0))])
        alive = np.flatnonzero(bounds[stops] - bounds[starts] >= LEAST_SCORE)
        if not len(alive):
            return
        at, owner = ranges(starts[alive], stops[alive])
        seen = np.unique((owner * len(self.terms) + term[at])[term[at] >= 0])  # each term once a passage
        owner, seen = seen // len(self.terms), seen % len(self.terms)

        run, source = ranges(self.term_runs[seen], self.term_runs[seen + 1])
        n_blocks = int(self.run_block.max()) + 1
        place = owner[source] * n_blocks + self.run_block[run]
        open_blocks = np.bincount(place, self.run_bound[run], len(alive) * n_blocks) >= LEAST_SCORE
        run, owner = run[open_blocks[place]], owner[source][open_blocks[place]]

        posting, source = ranges(self.run_postings[run], self.run_postings[run + 1])
        pair, which = np.unique(owner[source] * len(self.ids) + self.items[posting], return_inverse=True)
        score = np.bincount(which, self.impacts[posting], len(pair))
        for i in np.flatnonzero(score >= LEAST_SCORE):
            p, item = alive[pair[i] // len(self.ids)], pair[i] % len(self.ids)
            passage = words[starts[p] : stops[p]]
            there = hash_shingles(passage, np.array([len(passage)]))[1]
            overlaps = [float(np.isin(part, there).mean()) for part in self.shingles[item]]
            if min(overlaps) >= LEAST_OVERLAP:
                yield int(text[p]), int(item), float(score[i]), *overlaps


def answer_start(text: str) -> int:
    """Where the last sentence begins (0 when there is only one)."""
    breaks = [m.end() for m in re.finditer(r"[.?!:\n]+\s*", text.rstrip(" \t\n.?!:"))]
    return breaks[-1] if breaks else 0


def build_index(ids: list[int], texts: list[str]) -> ItemIndex | None:
    """Index test items; items with fewer than five words say too little to be recognised and are left out."""
    words, ends = hash_words(texts)
    sizes = np.diff(ends, prepend=0)
    fit = np.flatnonzero(sizes >= LEAST_WORDS)
    if not len(fit):
        return None
    at, item = ranges((ends - sizes)[fit], ends[fit])
    terms, term = np.unique(words[at], return_inverse=True)
    posting, tf = np.unique(term * len(fit) + item, return_counts=True)
    term, item = posting // len(fit), posting % len(fit)
    df = np.bincount(term)
    idf = np.log1p((len(fit) - df + 0.5) / (df + 0.5))
    norm = K1 * (1 - B + B * sizes[fit] / sizes[fit].mean())
    impacts = idf[term] * tf * (K1 + 1) / (tf + norm[item])
    impacts /= np.bincount(item, impacts)[item]

    block = item // BLOCK_ITEMS
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])]))
    run_bound, run_term = np.maximum.reduceat(impacts, first), term[first]
    term_runs = np.searchsorted(run_term, np.arange(len(terms) + 1))

    shingles = []
    questions = hash_words([texts[i][: answer_start(texts[i])] for i in fit])[1]
    for i, asked in zip(fit, np.diff(questions, prepend=0), strict=True):
        own = hash_shingles(words[ends[i] - sizes[i] : ends[i]], sizes[i : i + 1])[1]
        question = own[: max(asked - LEAST_WORDS + 1, 0)]
        answer = own[max(asked - LEAST_WORDS + 1, 0) :]  # with the words that lead to it
        shingles.append((question if len(question) else own, answer if len(answer) else own))
    return ItemIndex(np.array(ids)[fit], shingles, int(sizes[fit].max()), terms, np.maximum.reduceat(run_bound, term_runs[:-1]),
                     term_runs, block[first], run_bound, np.append(first, len(posting)), item, impacts)


def leaked_items(index: ItemIndex, text: Column) -> Column:
    """Array of ``struct(item_id, score, question_overlap, answer_overlap)`` for a text column, best passage of each item."""

    @F.pandas_udf("item_id array<bigint>, score array<double>, question_overlap array<double>, answer_overlap array<double>")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[dict[int, tuple]] = [{} for _ in range(len(batch))]
            for first, run in slabs(batch):
                for at, item, *match in index.search(*hash_words(run)):
                    best = found[first + at]
                    best[item] = max(best.get(item, (0.0,)), tuple(match))
            yield pd.DataFrame({
                name: pd.Series([[int(index.ids[i]) if field == 0 else m[field - 1] for i, m in sorted(f.items())] for f in found],
                                dtype=object)
                for field, name in enumerate(MATCH_FIELDS)})

    found = udf(text)
    return F.arrays_zip(*(found[name].alias(name) for name in MATCH_FIELDS))


def with_leaks(documents: DataFrame, items: DataFrame, name: str = "leaks") -> DataFrame:
    """Add the array of leaked test items to every document.

    ``items`` has ``item_id`` and ``text`` and may be of any size: it is
    indexed in parts of about 5,000 items, each searched by all documents.
    Null items and null documents match nothing.
    """
    items = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    parts = -(-items.count() // ITEMS_PER_INDEX)
    found = F.array().cast("array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        index = build_index([r["item_id"] for r in rows], [r["text"] for r in rows])
        if index:
            found = F.concat(found, leaked_items(index, F.col("text")))
    return documents.withColumn(name, found)


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a test item that it contains."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_leaks(documents, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
