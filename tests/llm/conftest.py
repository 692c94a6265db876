"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, id string, key int"


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts; it has extra columns whose names the operators use inside."""

    def make(texts, langs=None, sources=None):
        return spark.createDataFrame(
            [(i, t, langs[i] if langs else None, sources[i] if sources else None, len(t or ""), "w", "i", 1)
             for i, t in enumerate(texts)], DOCUMENT_SCHEMA)

    return make


@pytest.fixture()
def prose():
    """Random made-up sentences: ``prose(seed, words)``."""

    def make(seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))

    return make
