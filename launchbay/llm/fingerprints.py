"""Document fingerprints: the k smallest hashes of a text's word shingles.

Two fingerprints estimate how much of their texts' shingles agree
(resemblance), how much of one is in the other (containment), and how many
distinct shingles a text has.  The fingerprint of a text made of parts is the
merge of the parts' fingerprints, so long documents can be sketched in pieces.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5
HASH_BITS = 52


def shingle_hashes(text: Column) -> Column:
    """Hash of every run of five words; a shorter text has one shingle, a text without words none."""
    words = F.array_remove(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r", "   "), " "), "")

    def shingles(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - WORDS, F.lit(0))
        return F.when(F.size(hashed) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(hashed, i + j) for j in range(WORDS))), 64 - HASH_BITS)))

    # a lambda over an array of one array binds the words' hashes, so that they are computed once
    bound = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), shingles)
    return F.coalesce(F.get(bound, F.lit(0)), F.array().cast("array<bigint>"))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE) -> Column:
    """Fingerprint of a text column; null is an empty text, whose fingerprint is empty."""
    return smallest(shingle_hashes(text), size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts together (shingles across the cut are not seen)."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles that both texts have; 1 for two empty texts."""
    both = merge(a, b, size)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * F.lit(2.0**HASH_BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first text."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """Fingerprint as text: 13 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 13, "0"))), "")
