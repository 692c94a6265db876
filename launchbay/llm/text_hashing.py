"""Hash the words and word shingles of many texts at once with NumPy.

Texts are lower-cased; a word is a run of ASCII letters, ASCII digits and
non-ASCII characters, so punctuation and spacing never matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLAB_CHARS = 1 << 20
# Words are hashed in smaller runs, whose arrays fit a processor's cache.
HASHED_CHARS = 1 << 18
SLAB_TEXTS = 512
BASE = 0x100000001B3
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def slabs(texts: Sequence[str | None], chars: int = SLAB_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Cut a column of texts into runs of about ``chars`` characters.

    Yields the position of the run's first text and the run; nulls become
    empty texts.  A longer text is a run of its own.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and (size + len(text) > chars or len(run) == SLAB_TEXTS):
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all of their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class RangeHash:
    """Polynomial hashes of any byte ranges of one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.prefix[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.prefix[ends] - self.prefix[starts]) * self.back[starts])


def hash_words(texts: list[str], beginnings: Sequence[int] = ()) -> tuple[np.ndarray, ...]:
    """Hash every word of ``texts``.

    Returns the words' hashes in order, the number of words up to the end of
    each text, and for each length in ``beginnings`` the hashes of the words
    cut to so many UTF-8 bytes.
    """
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
    byte = np.arange(256)
    in_word = (byte >= 128) | ((byte >= 97) & (byte <= 122)) | ((byte >= 48) & (byte <= 57))
    edges = np.flatnonzero(np.diff(in_word[data], prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    hashed = RangeHash(data)
    cuts = (hashed(starts, np.minimum(ends, starts + n)) for n in beginnings)
    return hashed(starts, ends), np.searchsorted(starts, text_ends), *cuts


def hash_shingles(words: np.ndarray, word_ends: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; a shorter text has one shingle of all its words.

    Returns each shingle's text position and hash, in text order.
    """
    begins = np.concatenate([[0], word_ends[:-1]]).astype(np.int64)
    n_words = word_ends - begins
    n_shingles = np.where(n_words == 0, 0, np.maximum(n_words - size + 1, 1))
    owner = np.repeat(np.arange(len(word_ends)), n_shingles)
    first = np.arange(len(owner)) + np.repeat(begins - (np.cumsum(n_shingles) - n_shingles), n_shingles)
    limit = word_ends[owner]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    h = np.zeros(len(owner), np.uint64)
    for i in range(size):
        h = h * np.uint64(BASE) + np.where(first + i < limit, padded[first + i], np.uint64(0))
    return owner, mix(h)
