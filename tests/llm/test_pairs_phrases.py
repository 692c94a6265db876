"""Shingle join, hard negatives and phrases against brute force on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from launchbay.llm import phrases, shingle_join
from launchbay.llm.hard_negatives import hard_negatives
from launchbay.llm.signature_trees import bitmaps, close_pairs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def components(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 90 * len(x | y) > 0 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(x), group[i]) for i, x in enumerate(sets)]


def test_shingle_components(documents, prose):
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one\ttwo", "one two three", "É a b", "é a b", prose(3, 20_000), "x", "a b a b a b a"]
    for seed in range(12):
        words = prose(seed, rng.choice([12, 40, 200])).split()
        for changes in (0, 1, 1, 3, 6):
            copy = words.copy()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    got = shingle_join.shingle_components(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == components(texts)
    assert shingle_join.shingle_components(documents([])).count() == 0


def test_shingle_components_in_crowds(documents, prose, monkeypatch):
    monkeypatch.setattr(shingle_join, "CROWD", 4)
    monkeypatch.setattr(shingle_join, "CELL", 8)
    template = prose(1, 150)
    texts = [f"{template} {prose(seed // 2, 12 + seed % 7)}" for seed in range(60)] + [template] * 5
    got = shingle_join.shingle_components(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == components(texts)


def test_trees_lose_no_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 400, np.uint64) * np.uint64(2)
    sets = [np.unique(np.concatenate([base[: rng.integers(5, 400)], rng.integers(0, 1 << 63, rng.integers(0, 9), np.uint64)])) for _ in range(80)]
    size = np.array([len(s) for s in sets])
    bits = bitmaps(np.repeat(np.arange(80), size), np.concatenate(sets), 80)
    group = np.repeat([0, 1], 40)
    found = {(int(a), int(b)) for x, y in close_pairs(group, size, bits, np.arange(80), 90) for a, b in zip(x, y, strict=True)}
    near = {(i, j) for j in range(80) for i in range(j) if group[i] == group[j]
            and 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))}
    assert near and near <= found and len(found) < 800


def best_negatives(rows, every):
    table = {}
    for key, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            table[key] = min(table.get(key, row), row)
    out = []
    for anchor in (k for k in table if k % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(table[anchor][1], v, strict=False)), k, label) for k, (label, v) in table.items())
        for p, positive, _ in [r for r in scored if r[2] == table[anchor][0] and r[1] != anchor][:5]:
            fitting = [r for r in scored if r[2] != table[anchor][0] and 80 * -p <= 100 * -r[0] <= 100 * -p]
            out += [(anchor, positive, i, k, -p, -s) for i, (s, k, _) in enumerate(fitting[:5], 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [x + rng.gauss(0, 0.3) for x in centres[i % 4]]) for i in range(400)]
    rows += [(400 + i, i % 2, [0.5] * 6) for i in range(60)] + rows[:20]
    rows += [(500, None, [1.0] * 6), (510, 1, None), (520, 1, [1.0, None]), (530, 1, [math.nan]), (540, 1, [math.inf]), (550, 0, []),
             (560, 1, [1.0, -2.0]), (570, 0, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, label int, embedding array<float>, score int")
    want = best_negatives([tuple(r)[:3] for r in table.collect()], 10)
    anchors = F.col("vec_id") % 10 == 0
    assert len(want) > 300 and sorted(tuple(r) for r in hard_negatives(table, anchors).collect()) == want
    monkeypatch.setattr("launchbay.llm.hard_negatives.GROUP_COMPONENTS", 100)
    monkeypatch.setattr("launchbay.llm.hard_negatives.BLOCK_ROWS", 50)
    assert sorted(tuple(r) for r in hard_negatives(table, anchors).collect()) == want
    assert hard_negatives(table.limit(0), anchors).count() == 0


def strongest(rows, least, most):
    seen = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in seen.items():
        n = sum(c for g, c in f.items() if len(g) == 1)
        often = {g: c for g, c in f.items() if len(g) > 1 and c >= least}
        inside = {g[i:j] for g, c in often.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1) if j - i < len(g) and f[g[i:j]] <= c}
        scored = []
        for g, a in often.items():
            if g not in inside:
                score, k = min((1000 * a * n // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_phrases(documents):
    rng = random.Random(3)
    vocabulary = ["new", "york", "city", "of", "the", "a", "état", "東京", "São", "it's", "x\x00y"]
    texts = [None, "", "!?", "one", "New  York\tcity, new york City", "a " * 3000]
    texts += ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\r\n"]) for _ in range(200)) for _ in range(30)]
    texts += ["once upon a time there was"] * 12
    langs = [rng.choice(["en", "fr", None]) for _ in texts]
    for least, most in ((10, 2000), (3, 7)):
        got = phrases.collocations(documents(texts, langs), least, most).collect()
        assert sorted(tuple(r) for r in got) == strongest(zip(texts, langs, strict=True), least, most)
    assert phrases.collocations(documents([])).count() == 0
