"""Near-duplicate documents by consistent weighted sampling of TF-IDF word shingles.

Texts are weighted sets of five-word shingles.  Improved consistent weighted
sampling draws from each set a few samples that two sets share with the
probability of their weighted Jaccard similarity.  Bands of samples are
compared; texts that share a band are verified by their exact weighted
similarity; verified links form groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.llm.components import connected_groups
from launchbay.llm.tallies import rows_named
from launchbay.llm.text_hashing import HASHED_CHARS, hash_shingles, hash_words, slabs
from launchbay.session import read_table, shared_dir

SIMILARITY = 0.8
BUCKET_BITS = 18
SAMPLES = 32
# Samples per band.  Small bands find pairs just above the threshold; large
# bands split the crowds that share a passage but are otherwise different.
BAND_SIZES = (4, 8)
DRAWS_BITS = 14
# Members of a band that are all compared with each other at once.
CROWD = 8


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text position, hash and count of every distinct shingle of every text."""
    owner, shingle = hash_shingles(*hash_words(texts))
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])])[: len(owner)])
    return owner[first], shingle[first], np.diff(first, append=len(owner))


def buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of shingles over all documents, by hash bucket.

    The table has a fixed size: every task counts into its own copy, in
    pieces that are then summed piece by piece.  The frequency is smoothed by
    a hundredth of the corpus, which hides the chance company in a bucket at
    any corpus size, and keeps the edits of a widely copied text from
    outweighing the rest of it.
    """
    piece = 1 << 12

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, run in slabs(batch["text"], HASHED_CHARS):
                seen += np.bincount(buckets(weighted_shingles(run)[1]), minlength=len(seen))
        if seen.any():
            yield pd.DataFrame({"piece": range(len(seen) // piece), "seen": [p.tobytes() for p in seen.reshape(-1, piece)]})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(piece, np.int64)
        for counts in pieces["seen"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"piece": pieces["piece"][:1], "seen": [total.tobytes()]})

    schema = "piece int, seen binary"
    rows = documents.select("text").mapInPandas(count, schema).groupBy("piece").applyInPandas(add, schema).collect()
    seen = np.zeros((1 << BUCKET_BITS) // piece * piece).reshape(-1, piece)
    for row in rows:
        seen[row["piece"]] = np.frombuffer(row["seen"], np.int64)
    n = max(documents.count(), 1)
    return np.log1p(n / (seen.ravel() + 0.01 * n)).astype(np.float32)


def band_keys(text: Column, idf: np.ndarray) -> Column:
    """Keys of a text column's bands; null and wordless texts have none.

    For each sample, a shingle of weight w draws r and c from Gamma(2, 1) and
    b from [0, 1); the sample is the shingle with the least
    ln c - r * (floor(ln w / r + b) - b + 1).
    """

    @F.pandas_udf("array<bigint>")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rng = np.random.default_rng(7)
        draws = 1 << DRAWS_BITS
        r = rng.gamma(2, 1, draws).astype(np.float32)
        log_c = np.log(rng.gamma(2, 1, draws)).astype(np.float32)
        b = rng.random(draws, np.float32)
        spread = rng.integers(1, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            out = []
            for _, run in slabs(batch, HASHED_CHARS):
                owner, shingle, count = weighted_shingles(run)
                log_w = np.log(count * idf[buckets(shingle)])
                texts, first = np.unique(owner, return_index=True)
                samples = np.zeros((len(texts), SAMPLES), np.uint64)
                for i in range(SAMPLES if len(texts) else 0):
                    h = shingle * spread[i]
                    draw = (h >> np.uint64(64 - DRAWS_BITS)).astype(np.int64)
                    step = r[draw]
                    level = np.floor(log_w / step + b[draw])
                    rank = log_c[draw] - step * (level - b[draw] + 1)
                    # ordered like the rank, with the shingle's hash below it
                    bits = rank.astype(np.float32).view(np.int32).astype(np.int64)
                    ordered = np.where(bits < 0, -(bits & 0x7FFFFFFF), bits) + (1 << 31)
                    packed = (ordered.astype(np.uint64) << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))
                    samples[:, i] = np.minimum.reduceat(packed, first) & np.uint64(0xFFFFFFFF)
                keys = []
                for size in BAND_SIZES:
                    for start in range(0, SAMPLES, size):
                        key = np.full(len(texts), start * 64 + size, np.uint64)
                        for i in range(start, start + size):
                            key = (key ^ samples[:, i]) * np.uint64(0x9E3779B97F4A7C15)
                            key ^= key >> np.uint64(31)
                        keys.append(key.view(np.int64))
                found = [np.zeros(0, np.int64)] * len(run)
                for text_at, row in zip(texts, np.stack(keys, axis=1), strict=True):
                    found[text_at] = row
                out += found
            yield pd.Series(out, dtype=object)

    return udf(text)


def similarity(a: Column, b: Column, idf: np.ndarray) -> Column:
    """Weighted Jaccard similarity of two text columns' shingles."""

    @F.pandas_udf("double")
    def udf(left: pd.Series, right: pd.Series) -> pd.Series:
        out = [np.zeros(0)]
        for first, run in slabs(left, HASHED_CHARS):
            n = len(run)
            owner, shingle, count = weighted_shingles(run + list(right[first : first + n]))
            weight = count * idf[buckets(shingle)]
            order = np.lexsort((shingle, owner % n))
            pair, shingle, weight = owner[order] % n, shingle[order], weight[order]
            shared = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
            common = np.bincount(pair[shared], np.minimum(weight[shared], weight[shared + 1]), n)
            total = np.bincount(pair, weight, n) - common
            out.append(common / np.maximum(total, 1e-9))
        return pd.Series(np.concatenate(out))

    return udf(a, b)


def telling_shingles(text: Column, idf: np.ndarray, rarity: np.ndarray) -> Column:
    """Hashes of the rarest shingles of a text column that hold just over a fifth of each text's weight.

    Two texts without one of these in common share less than 0.8 of either
    one's weight, so they are not similar.  This holds for any order of the
    shingles; the rarest ones bring the fewest texts together.
    """

    @F.pandas_udf("array<bigint>")
    def udf(column: pd.Series) -> pd.Series:
        out = []
        for _, run in slabs(column, HASHED_CHARS):
            owner, shingle, count = weighted_shingles(run)
            order = np.lexsort((shingle, -rarity[buckets(shingle)], owner))
            owner, shingle, weight = owner[order], shingle[order], (count * idf[buckets(shingle)]).astype(np.float64)[order]
            ends = np.searchsorted(owner, np.arange(len(run) + 1))
            total = np.concatenate([[0.0], np.cumsum(weight)])
            before = total[:-1] - total[ends[owner]]
            taken = before <= (1 - SIMILARITY + 1e-6) * (total[ends[owner + 1]] - total[ends[owner]])
            out += np.split(shingle[taken].view(np.int64), np.searchsorted(owner[taken], np.arange(1, len(run))))
        return pd.Series(out, dtype=object)

    return udf(text)


def parted_bands(bands: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """``id``, ``key`` and ``group`` of the bands whose members are in several groups, with the band's size ``n``.

    An id that ``groups`` doesn't have is a group of its own.
    """
    if groups is None:
        placed, member = bands.select("id", "key"), F.struct(F.col("id").alias("group"))
    else:
        placed = bands.select("id", "key").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        member = F.struct("group", "id")
    dealt = placed.repartition("key")  # shuffled once for both uses, which need the same columns
    sizes = dealt.groupBy("key").agg(F.count("*").alias("n"), F.min(member).alias("lo"), F.max(member).alias("hi"))
    parted = dealt.join(sizes.where("lo.group < hi.group").select("key", "n"), "key")
    return parted.select("id", "key", (F.col("id") if groups is None else F.col("group")).alias("group"), "n").checkpoint()


def met_pairs(bands: DataFrame) -> DataFrame:
    """``(a, b)`` for all members of a band that are in different groups; members of one group never meet, however many they are."""
    held = bands.select("key", "group").distinct()
    met = held.alias("x").join(held.alias("y"), "key").where("x.group < y.group").select(
        "key", F.col("x.group").alias("group_a"), F.col("y.group").alias("group_b"))
    for side in "ab":
        met = met.join(bands.select("key", F.col("group").alias(f"group_{side}"), F.col("id").alias(side)), ["key", f"group_{side}"])
    return met.select("a", "b")


def linked_pairs(bands: DataFrame, verified: Callable[[DataFrame], DataFrame],
                 complete: Callable[[DataFrame], DataFrame] | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Verified links that join the same ids as if all that share a band were compared.

    In a small band all members are compared.  In a larger one every member is
    first compared with two of its members, so a crowd of n copies makes 2n
    pairs.  Where this leaves several groups, they mostly share a passage without
    being similar.  ``complete`` turns these bands into new ones, of which any two
    similar ids that shared a band share one again.  Where there are no other bands to go to,
    all members that are still in different groups are compared.

    ``bands`` has ``id`` and ``key``; ``verified`` takes pairs ``(a, b)``, a < b, and
    returns those that are similar; ``groups`` are known already.
    """

    def compared(pairs: DataFrame) -> DataFrame:
        return verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    bands = parted_bands(bands, groups)
    few, many = bands.where(F.col("n") <= CROWD), bands.where(F.col("n") > CROWD)
    member = F.struct("group", "id")
    ends = many.groupBy("key").agg(F.array(F.min(member), F.max(member)).alias("ends"))
    to_ends = many.join(ends, "key").select("group", F.col("id").alias("a"), F.explode("ends").alias("end")).where("group != end.group")
    pairs = few.alias("x").join(few.alias("y"), "key").where("x.group < y.group").select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    links = compared(pairs.unionByName(to_ends.select("a", F.col("end.id").alias("b"))))
    if groups is not None:
        links = links.unionByName(groups.select(F.col("group").alias("a"), F.col("node").alias("b")))
    groups = connected_groups(links)
    # from each id to its group's smallest, which stands for all links so far
    links = groups.select(F.col("group").alias("a"), F.col("node").alias("b"))
    apart = parted_bands(many, groups)
    if apart.isEmpty():
        return links
    if complete:
        return linked_pairs(complete(apart.select("id", "key")), verified, groups=groups)
    return links.unionByName(compared(met_pairs(apart)))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document.

    ``class_id`` is the smallest id among the documents that are linked, over
    any number of steps, by equal text or a similarity of 0.8 or more.  Null
    texts and texts without words are alone in their class unless another text is
    equal; null texts equal nothing.  Copies count as one text until the end.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select("doc_id", "text")
    idf = shingle_weights(texts)
    marks = texts.select(
        "doc_id", F.coalesce(F.md5("text"), F.col("doc_id").cast("string")).alias("digest"),
        band_keys(F.col("text"), idf).alias("keys")).checkpoint()
    distinct = marks.groupBy("digest").agg(F.min("doc_id").alias("id"))
    members = marks.join(distinct, "digest").select("doc_id", "id", "keys")
    bands = members.where("doc_id = id").select("id", F.explode("keys").alias("key")).distinct()

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        paired = rows_named(texts, "doc_id", pairs.select(F.explode(F.array("a", "b"))))
        with_a = paired.join(pairs, paired["doc_id"] == pairs["a"]).select("a", "b", F.col("text").alias("text_a"))
        both = paired.join(with_a, paired["doc_id"] == with_a["b"]).select("a", "b", "text_a", F.col("text").alias("text_b"))
        return both.where(similarity(F.col("text_a"), F.col("text_b"), idf) >= SIMILARITY).select("a", "b")

    def complete(crowds: DataFrame) -> DataFrame:
        ids = crowds.select("id").distinct()
        crowd = rows_named(texts, "doc_id", ids).join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").checkpoint()
        keys = telling_shingles(F.col("text"), idf, shingle_weights(crowd))
        return crowd.select(F.col("doc_id").alias("id"), F.explode(keys).alias("key"))

    groups = connected_groups(linked_pairs(bands, verified, complete)).withColumnRenamed("node", "id")
    return members.join(groups, "id", "left").select("doc_id", F.coalesce("group", "id").alias("class_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_groups(read_table(spark, base_dir, "documents"))
