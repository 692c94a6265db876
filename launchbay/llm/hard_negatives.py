"""Hard negatives for contrastive training, found with the threshold algorithm.

For an anchor and one of its positives, hard negatives are the rows of other
labels that score highest in a window just below the positive's score.  Rows
are searched in blocks.  A block has one list per dimension, sorted by that
component.  An anchor walks the lists from the end that its own component's
sign favours, scores each row it meets, and stops as soon as no unseen row can
reach the k-th score of any of its windows.  Anchors are taken in groups of
bounded size, each searched against all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.session import run_dir

POSITIVES = 5
NEGATIVES = 5
# Components of all anchors that are searched at once (8 bytes each, sent to every task).
GROUP_COMPONENTS = 1 << 21
BLOCK_ROWS = 8192
FIRST_DEPTH = 16
SCALE = 256
# Scores up to here are exact in floating point.
MOST_SCORE = 2**53


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` components; missing ones are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class SortedLists:
    """A block of rows with one list per dimension, in descending order of that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(-vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[np.ndarray]:
        """For each window of scores, low to high, the ``k`` best allowed rows in it, ties by smaller id."""
        n = len(self.ids)
        up, down = anchor < 0, anchor >= 0
        scores = np.full(n, np.nan)
        seen = np.zeros(n, bool)
        start, end = 0, min(FIRST_DEPTH, n)
        while True:
            met = np.zeros(n, bool)
            met[self.order[down, start:end]] = True
            met[self.order[up, n - end : n - start]] = True
            fresh = np.flatnonzero(met & ~seen & allowed)
            seen |= met
            scores[fresh] = self.vectors[fresh] @ anchor
            # no unseen row can score more than the last components met would together
            threshold = anchor[down] @ self.values[down, end - 1] + anchor[up] @ self.values[up, n - end]
            if end == n or all(threshold < kth_score(scores, low, high, k) for low, high in windows):
                break
            start, end = end, min(2 * end, n)
        found = []
        for low, high in windows:
            rows = np.flatnonzero((scores >= low) & (scores <= high))
            found.append(rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]])
        self.scores = scores
        return found


def kth_score(scores: np.ndarray, low: float, high: float, k: int) -> float:
    """The ``k``-th best score between ``low`` and ``high``, or ``low`` when there are fewer."""
    inside = scores[(scores >= low) & (scores <= high)]
    return np.partition(inside, -k)[-k] if len(inside) >= k else low


def search(rows: DataFrame, width: int, anchors: list[tuple], same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every block for every window of the anchors, as ``anchor_id, limit, id, score``.

    An anchor is its id, label, vector and the upper limits of its windows.
    With ``same_label`` it is compared with other rows of its label, in one
    window without limits; else with rows of other labels whose score is
    between four fifths of a limit and the limit.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (len(batch) and anchors):
                continue
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            block = SortedLists(ids, labels, matrix(batch.column(2), width))
            out = []
            for anchor_id, label, vector, limits in anchors:
                padded = np.zeros(width)
                padded[: len(vector)] = vector
                allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
                windows = [(-np.inf, np.inf)] if same_label else [(-(-80 * limit // 100), limit) for limit in limits]
                for limit, found in zip(limits, block.best(padded, allowed, windows, k), strict=True):
                    out.append((np.full(len(found), anchor_id), np.full(len(found), limit), ids[found], block.scores[found].astype(np.int64)))
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "limit", "id", "score"])

    order = Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "id")
    found = rows.select("vec_id", "label", "vector").mapInArrow(scan, "anchor_id bigint, limit bigint, id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def searchable(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with components scaled to integers, in blocks."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    usable = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"), scaled.alias("vector"))
    blocks = usable.repartition(max(1, math.ceil(usable.count() / BLOCK_ROWS)), "vec_id")
    return blocks.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """The hardest negatives of every anchor for each of its positives.

    ``anchors`` tells from ``vec_id`` which rows are anchors.  Rows with a null
    label, a null vector, or a null or infinite component take no part; of rows
    with the same key, the one with the least label and vector does.  Vectors
    of different lengths are compared as if padded with zeros.  Scores are inner
    products of components scaled by 256 and rounded down.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "hard_negatives")
    searchable(rows, key, label, vector).write.parquet(f"{folder}/rows")
    table = spark.read.parquet(f"{folder}/rows")
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    width, most, n = table.agg(F.max(F.size("vector")), F.max(largest), F.count_if(anchors)).first()
    width = max(width or 0, 1)
    if width * (most or 0) ** 2 >= MOST_SCORE:
        raise ValueError(f"components up to {most / SCALE:g} give scores that are too large")

    groups = max(1, math.ceil(n * width / GROUP_COMPONENTS))
    for group in range(groups):
        chosen = table.where(anchors & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)).collect()
        queries = [(r.vec_id, r.label, np.array(r.vector), [0]) for r in chosen]
        search(table, width, queries, True, POSITIVES).write.parquet(f"{folder}/positives/{group}")
        limits: dict[int, set[int]] = {}
        for r in spark.read.parquet(f"{folder}/positives/{group}").select("anchor_id", "score").collect():
            limits.setdefault(r.anchor_id, set()).add(r.score)
        queries = [(i, label, v, sorted(limits[i])) for i, label, v, _ in queries if i in limits]
        search(table, width, queries, False, NEGATIVES).write.parquet(f"{folder}/negatives/{group}")
    positives, negatives = (spark.read.parquet(*(f"{folder}/{side}/{g}" for g in range(groups))) for side in ("positives", "negatives"))
    positives = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("limit"))
    return positives.join(negatives, ["anchor_id", "limit"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
