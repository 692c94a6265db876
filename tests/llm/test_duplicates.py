"""Repeated passages, near duplicates, lines, fingerprints and groups against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from launchbay.llm import fingerprints, near_duplicates, repeated_passages
from launchbay.llm.components import connected_groups


def brute_force(texts, length=100):
    """Kept bytes of each text, window by window."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        out.append(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def test_repeated_passages(documents, prose):
    shared = prose(1, 60)
    texts = [prose(2, 50) + shared, shared + prose(3, 40), None, "", "é" * 300, "ab" * 400, shared[:99], shared[5:105],
             prose(4, 30) + shared[20:150] + prose(5, 5) + shared[100:260], shared + shared, prose(2, 50), "x" + shared]
    for batches in (1, 2, 5):
        got = repeated_passages.remove_repeats(documents(texts), batches).orderBy("doc_id").collect()
        assert [bytes(r.kept) for r in got] == brute_force(texts)
        assert all(sum(r.ends) - sum(r.starts) == len((r.text or "").encode()) - len(r.kept) for r in got)
    assert repeated_passages.remove_repeats(documents([])).count() == 0


def test_index_levels_merge(spark, documents, scratch):
    index = repeated_passages.PassageIndex(spark, scratch)
    sizes = []
    for _ in range(5):
        index.add(documents(["a"]))
        sizes.append([n for n, _ in index.levels])
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]


def test_near_duplicates(documents, prose):
    base = prose(1, 300).split()
    edited = base.copy()
    edited[100:103] = ["new", "words", "here"]
    half = base[:150] + prose(2, 150).split()
    texts = [" ".join(base), " ".join(edited), " ".join(half), " ".join(base), None, None, "", "", "!!", prose(3, 20_000),
             "one two", "One, two."]
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_groups(documents(texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 10}
    assert near_duplicates.duplicate_groups(documents([])).count() == 0


def test_near_duplicates_within_a_templated_crowd(documents, prose):
    template = prose(1, 340)
    own = [prose(seed, 60).split() for seed in range(10, 50)]
    texts = [f"{template} {' '.join(words)}" for words in own]
    copies = [f"{template} {' '.join([*words[:-8], *prose(99 + i, 8).split()])}" for i, words in enumerate(own)]
    table = documents(texts + copies)
    idf = near_duplicates.shingle_weights(table)
    sides = table.select(F.col("doc_id").alias("a"), F.col("text").alias("x")).crossJoin(
        table.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))).where("a < b")
    near = sides.where(near_duplicates.similarity(F.col("x"), F.col("y"), idf) >= 0.8).select("a", "b").collect()
    assert {tuple(r) for r in near} == {(i, i + len(own)) for i in range(len(own))}
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_groups(table).collect()}
    assert sum(got[a] == got[b] for a, b in near) >= 0.95 * len(near)


def test_middle_members_of_a_band_are_compared(spark):
    bands = spark.createDataFrame([(i, 1) for i in range(6)], "id bigint, key bigint")
    links = near_duplicates.linked_pairs(bands, lambda pairs: pairs.where("a = 2 and b = 3"))
    assert [tuple(r) for r in links.collect()] == [(2, 3)]


def test_no_member_of_a_large_band_is_missed(spark):
    # ids 0 to 19 are one group; only its member 7 is like an id outside of it
    bands = spark.createDataFrame([(i, 1) for i in range(40)], "id bigint, key bigint")
    similar = "(a = 0 and b < 20) or (a = 7 and b = 30)"
    links = near_duplicates.linked_pairs(bands, lambda pairs: pairs.where(similar))
    groups = {r.node: r.group for r in connected_groups(links).collect()}
    assert groups == {i: 0 for i in (*range(1, 20), 30)}


def test_groups(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100 + i, 200) for i in range(30)] + [(7, 7)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in (*range(101, 130), 200)}


def test_fingerprints(spark, prose):
    a, b = prose(1, 400), prose(2, 400)
    f = fingerprints
    rows = spark.createDataFrame([(a, a + " " + b), (a, a), (a, b), ("", None), ("one two", "one  two"), ("", a)], "x string, y string")
    x, y = f.fingerprint(F.col("x")), f.fingerprint(F.col("y"))
    got = rows.select(f.resemblance(x, y), f.containment(x, y), f.distinct_shingles(x), f.as_text(x) == f.as_text(y)).collect()
    assert abs(got[0][0] - 0.5) < 0.15 and got[0][1] > 0.75 and abs(got[0][2] - 396) < 120
    assert [(r[0], r[3]) for r in got[1:]] == [(1, True), (0, False), (1, True), (1, True), (0, False)]
    merged = rows.limit(1).select(f.merge(f.fingerprint(F.lit(a)), f.fingerprint(F.lit(b))).alias("m"), y.alias("y")).first()
    assert len(set(merged.m) & set(merged.y)) >= 120
