"""Collocations: phrases of two to five words that occur far more often than their parts suggest.

The corpus is a weighted graph.  Every word position gives an edge: the
longest run of up to five words that starts there, weighted by how often it
occurs.  A shorter run is a node; its count is the flow over the edges that
start with it, plus the runs that end with it where a piece of text ends.  So
the text is counted once, for the longest runs only, and all shorter counts
are derived.  A node whose whole flow runs over one edge is a part of an
unbranched path and is merged into the longer phrase.

A phrase is frequent only if all its pairs of neighbouring words are, so
pieces are also cut at rare pairs.  Rare pairs are told by a bitmap of fixed
size, which may miss some of them, but never cuts a frequent phrase.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchbay.llm.tallies import bitmap, may_hold
from launchbay.llm.text_hashing import RangeHash, mix, slabs
from launchbay.session import read_table, run_dir

MOST_WORDS = 5
LEAST_COUNT = 100
PER_LANGUAGE = 2000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t", b"abcdefghijklmnopqrstuvwxyz ")
PIECE_ENDS = b".,;:!?\n\v\f\r"


class WordRuns:
    """The words of many texts in one buffer, with single spaces between words."""

    def __init__(self, texts: list[str]):
        raw = np.frombuffer(b"\n".join(t.encode("utf-8", "replace") for t in texts).translate(LOWER) + b"\n", np.uint8)
        space = raw == 32
        self.data = raw[~(space & np.concatenate([[False], space[:-1]]))]
        ends_piece = np.isin(self.data, np.frombuffer(PIECE_ENDS, np.uint8))
        edges = np.flatnonzero(np.diff(~ends_piece & (self.data != 32), prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.piece = np.cumsum(ends_piece)[self.starts] if len(edges) else np.zeros(0, np.int64)
        self.hashed = RangeHash(self.data)

    def followed(self) -> np.ndarray:
        """Whether each word has a next word in its piece."""
        return np.append(self.piece[1:] == self.piece[:-1], np.zeros(min(len(self.piece), 1), bool))

    def pairs(self, salt: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are followed by another, and the pairs' hashes."""
        first = np.flatnonzero(self.followed())
        return first, mix(self.hashed(self.starts[first], self.ends[first + 1]) + np.uint64(salt))

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The text between each start and end."""
        sizes = ends - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[at])])


def language_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, int, WordRuns]]:
    """Language, a number made from it, and words, for stretches of a batch's texts of one language."""
    rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
    for lang, texts in rows.groupby("lang")["text"]:
        for _, run in slabs(texts):
            yield lang, zlib.crc32(lang.encode()) << 20, WordRuns(run)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of pairs of neighbouring words with their counts."""
    for batch in batches:
        for _, salt, words in language_runs(batch):
            pair, seen = np.unique(words.pairs(salt)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(seen)], ["pair", "seen"])


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """Bitmap in which every pair of words with at least ``least`` occurrences has its bit set."""
    pairs = texts.mapInArrow(count_pairs, "pair bigint, seen bigint").groupBy("pair").agg(F.sum("seen").alias("seen"))
    return bitmap(pairs.where(F.col("seen") >= least).select("pair"))


def longest_runs(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``seen``: the longest run from every word on, counted.

    A run has at most five words and ends with its piece or before a rare pair.
    """
    frequent = frequent_pairs(texts, least)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, salt, words in language_runs(batch):
                n = len(words.starts)
                if not n:
                    continue
                first, pair = words.pairs(salt)
                goes_on = np.zeros(n + MOST_WORDS, bool)
                goes_on[first] = may_hold(frequent, pair)
                length, going = np.ones(n, np.int64), np.ones(n, bool)
                for i in range(MOST_WORDS - 1):
                    going &= goes_on[i : n + i]
                    length += going
                ends = words.ends[np.arange(n) + length - 1]
                _, one, seen = np.unique(words.hashed(words.starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(one)), words.texts(words.starts[one], ends[one]).cast(pa.large_string()).cast(pa.string()),
                     pa.array(length[one].astype(np.int32)), pa.array(seen)], ["lang", "phrase", "words", "seen"])

    found = texts.mapInArrow(runs, "lang string, phrase string, words int, seen bigint")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("seen").alias("seen"))


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``seen`` of every phrase of one to five words.

    Counts of ``least`` or more, and those of single words, are exact; rarer
    phrases may be missing or have lower counts.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "phrases")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    longest_runs(texts, least).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    longer = None
    for n in range(MOST_WORDS, 0, -1):
        level = runs.where(F.col("words") == n).select("lang", "phrase", "seen")
        if longer is not None:
            flow = longer.select("lang", F.substring_index("phrase", " ", n).alias("phrase"), "seen")
            level = level.unionByName(flow).groupBy("lang", "phrase").agg(F.sum("seen").alias("seen"))
        level.write.parquet(f"{folder}/levels/words={n}")
        longer = spark.read.parquet(f"{folder}/levels/words={n}")
    return spark.read.schema("lang string, phrase string, seen bigint, words int").parquet(f"{folder}/levels")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of each language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends; a null language is ``und`` and a null text is empty.  Repeated rows
    count as often as they stand.  A phrase of count a, cut into parts of
    counts l and r, scores ``floor(1000 a n / (l r))`` with n the language's
    number of words; its weakest cut counts, of equal ones the first.  Phrases
    that occur only inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    counts = phrase_counts(documents, least)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("seen").alias("n"))
    frequent = counts.where(F.col("seen") >= least).select("lang", "phrase", "words", "seen")
    phrases = frequent.where("words > 1")
    first_words = F.expr("substring_index(phrase, ' ', words - 1)")
    last_words = F.expr("substring_index(phrase, ' ', 1 - words)")
    edges = phrases.where("words > 2").select("lang", F.explode(F.array(first_words, last_words)).alias("phrase"), "seen")
    busiest = edges.groupBy("lang", "phrase").agg(F.max("seen").alias("most"))
    branching = phrases.join(busiest, ["lang", "phrase"], "left").where("most is null or most < seen").drop("most")

    cuts = branching.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("seen").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("seen").alias("r"))
    # decimals of 38 digits hold the products exactly
    score = F.expr("cast(1000 * cast(seen as decimal(17, 0)) * cast(n as decimal(17, 0)) as decimal(38, 0))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", F.col("seen").alias("a"), "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= per_language).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(read_table(spark, base_dir, "documents"))
