"""Documents whose sets of three-word shingles are nearly equal, joined exactly.

Two sets of Jaccard similarity 0.9 differ so little that the rarest tenths of
their shingles overlap.  Documents therefore meet under their rare shingles,
and signature trees tell which of those that meet can be similar enough.
Pairs that meet as often as similar sets must are verified on whole texts.

A shingle with very many documents marks a crowd of copies.  Its documents are
first compared with one of them, which links nearly all; the trees then skip
pairs that are linked already, and large crowds are cut into cells of bounded
size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.llm.components import connected_groups
from launchbay.llm.signature_trees import WORDS, bitmaps, close_pairs
from launchbay.llm.tallies import bucket_counts, rows_named
from launchbay.llm.text_hashing import RangeHash, hash_shingles, slabs
from launchbay.session import read_table, shared_dir

SHINGLE = 3
PERCENT = 90
COUNT_BITS = 18
# Documents under one shingle from which on they are first compared with one of them.
CROWD = 32
CELL = 2048

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text position and hash of every distinct shingle, in order.

    Words are separated by ASCII white space; only A-Z are lower-cased.  A
    text of fewer than three words has one shingle, one without words none.
    """
    raw = [t.encode("utf-8", "replace").translate(LOWER) for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    edges = np.flatnonzero(np.diff(data != 32, prepend=False))
    words = RangeHash(data)(edges[0::2], edges[1::2])
    owner, shingle = hash_shingles(words, np.searchsorted(edges[0::2], text_ends), SHINGLE)
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[new], shingle[new]


def describe(text: Column, counts: np.ndarray) -> Column:
    """A text's set: ``n`` shingles, a ``digest`` of them all, the ``rare`` ones and a bitmap (``bits``)."""

    @F.pandas_udf("n bigint, digest string, rare array<bigint>, bits binary")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, run in slabs(batch):
                owner, shingle = shingle_sets(run)
                ends = np.searchsorted(owner, np.arange(len(run)), "right")
                begins = np.append(0, ends[:-1])
                order = np.lexsort((shingle, counts[(shingle >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], owner))
                bits = bitmaps(owner, shingle, len(run))
                for i, (b, e) in enumerate(zip(begins, ends, strict=True)):
                    digest = hashlib.md5(shingle[b:e].tobytes()).hexdigest() if e > b else None
                    rare = shingle[order[b : b + (e - b) // 10 + 1 if e > b else b]]
                    rows.append((e - b, digest, rare.view(np.int64), bits[i].tobytes()))
            yield pd.DataFrame(rows, columns=["n", "digest", "rare", "bits"])

    return udf(text)


def similar(a: Column, b: Column) -> Column:
    """Whether two texts' sets have a Jaccard similarity of 0.9 or more."""

    @F.pandas_udf("boolean")
    def udf(left: pd.Series, right: pd.Series) -> pd.Series:
        out = [np.zeros(0, bool)]
        for first, run in slabs(left):
            n = len(run)
            owner, shingle = shingle_sets(run + list(right[first : first + n]))
            order = np.lexsort((shingle, owner % n))
            pair, shingle = owner[order] % n, shingle[order]
            shared = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1])], minlength=n)
            out.append(100 * shared >= PERCENT * (np.bincount(pair, minlength=n) - shared))
        return pd.Series(np.concatenate(out))

    return udf(a, b)


def meets_enough(times: Column) -> Column:
    """Whether sets of sizes ``n_a`` and ``n_b`` with so many common rare shingles can be similar.

    Of the two rare tenths, take the one that ends first in the order of
    rarity.  Its shingles that both sets have are in the other tenth too, so
    all that are missing there count against the overlap.
    """
    overlap = F.expr(f"ceil({PERCENT} * (n_a + n_b) / {100 + PERCENT})")
    return times >= F.least(overlap - F.expr("n_a - (n_a div 10 + 1)"), overlap - F.expr("n_b - (n_b div 10 + 1)"))


def tree_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of ids with their sizes from rows sorted by group; a group may span batches."""
    held: list[pa.RecordBatch] = []

    def walk(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        token, cell, ids, size, part = (rows[c].to_numpy() for c in ("token", "cell", "id", "n", "part"))
        group = np.cumsum(np.append(True, (token[1:] != token[:-1]) | (cell[1:] != cell[:-1])))
        bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(-1, WORDS)
        for x, y in close_pairs(group, size, bits, part, PERCENT):
            if len(x):
                x, y = np.where(ids[x] < ids[y], (x, y), (y, x))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[x], ids[y], size[x], size[y])], ["a", "b", "n_a", "n_b"])

    for batch in batches:
        if not len(batch):
            continue
        token, cell = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("token", "cell"))
        same = np.flatnonzero((token != token[-1]) | (cell != cell[-1]))
        cut = same[-1] + 1 if len(same) else 0
        if cut:
            yield from walk(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        elif held:
            last = held[-1]
            if (last["token"][-1].as_py(), last["cell"][-1].as_py()) != (token[0], cell[0]):
                yield from walk(pa.Table.from_batches(held))
                held = []
        held.append(batch.slice(cut))
    if held:
        yield from walk(pa.Table.from_batches(held))


def candidate_pairs(sets: DataFrame, meetings: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that meet under a shingle, may be similar and are of different parts.

    ``sets`` has ``id, n, bits``; ``meetings`` a row ``(token, id)`` for each
    document under a shared shingle; ``parts`` maps linked documents to their
    part.  Under a shingle with many documents, those of the main part are
    only compared with the others: each document has a home cell, and the others
    visit all of them.
    """
    placed = meetings.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    groups = placed.groupBy("token").agg(
        F.count("*").alias("docs"), F.min("part").alias("lo"), F.max("part").alias("hi"), F.min_by("part", "id").alias("main"))
    # the number of documents outside the main part sizes the visits
    apart = placed.join(groups.where("lo < hi"), "token").withColumn("visits", F.col("part") != F.col("main"))
    cells = F.expr(f"cast(ceil(docs / {CELL}) as int)")
    home, visit = F.pmod(F.xxhash64("id"), cells), F.pmod(F.xxhash64("id", F.lit(1)), cells)
    every = F.sequence(F.lit(0), cells - 1)
    at = F.array_distinct(F.concat(
        F.transform(every, lambda i: home * cells + i),
        F.when(F.col("visits"), F.transform(every, lambda i: i * cells + visit)).otherwise(F.array().cast("array<bigint>"))))
    rows = apart.select("token", "id", "part", F.explode(at).alias("cell")).join(sets.select("id", "n", "bits"), "id")
    ordered = rows.repartition("token", "cell").sortWithinPartitions("token", "cell", "part", "n")
    found = ordered.mapInArrow(tree_pairs, "a bigint, b bigint, n_a bigint, n_b bigint")
    return found.groupBy("a", "b", "n_a", "n_b").count().where(meets_enough(F.col("count"))).select("a", "b")


def shingle_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between documents whose sets have a Jaccard similarity of 0.9 or more.  Null
    texts and texts without words have no shingles and are linked with
    nothing.  Equal sets count as one until the end; a repeated row gets the
    same result twice.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    counts = bucket_counts(texts.select("text"), lambda run: shingle_sets(run)[1], COUNT_BITS)
    marks = texts.withColumn("set", describe(F.col("text"), counts)).select("doc_id", "set.*").checkpoint()
    sets = marks.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min(F.struct("doc_id", "n", "rare", "bits")).alias("s")).select(F.col("s.doc_id").alias("id"), "s.n", "s.rare", "s.bits", "digest").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        paired = rows_named(texts, "doc_id", pairs.select(F.explode(F.array("a", "b"))))
        left = paired.join(pairs, paired["doc_id"] == pairs["a"]).select("a", "b", F.col("text").alias("text_a"))
        both = paired.join(left, paired["doc_id"] == left["b"]).select("a", "b", "text_a", F.col("text").alias("text_b"))
        return both.where(similar(F.col("text_a"), F.col("text_b"))).select("a", "b")

    keys = sets.select("id", "n", F.explode("rare").alias("token"))
    shared = keys.groupBy("token").agg(F.count("*").alias("docs"), F.min(F.struct("id", "n")).alias("first")).where("docs > 1")
    meetings = keys.join(shared, "token").checkpoint()
    crowds = meetings.where((F.col("docs") > CROWD) & (F.col("id") != F.col("first.id"))).groupBy(
        F.col("first.id").alias("a"), F.col("id").alias("b"), F.col("first.n").alias("n_a"), F.col("n").alias("n_b")).count()
    # a crowd's shingles may have different first documents, so half of the meetings are enough to try a pair
    near_first = linked(crowds.where(meets_enough(2 * F.col("count"))).select("a", "b")).checkpoint()
    parts = connected_groups(near_first).select(F.col("node").alias("id"), F.col("group").alias("part"))
    links = near_first.unionByName(linked(candidate_pairs(sets, meetings.select("token", "id"), parts)))
    groups = connected_groups(links).withColumnRenamed("node", "id")
    joined = sets.join(groups, "id", "left").select("digest", F.coalesce("group", "id").alias("group"))
    return marks.join(joined, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id"))


def document_shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of the documents table under near-equal shingle sets."""
    return shingle_components(read_table(spark, base_dir, "documents"))
