"""Summaries of fixed size of a whole table's hashed items: how often they occur, and which there are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.llm.text_hashing import slabs

PIECE = 1 << 12
# Most bits of the hash that place an item in a bitmap: 2 ** 27 bits are 16 MB.
BITMAP_BITS = 27
PAGE_BITS = 15


def bucket_counts(texts: DataFrame, hashes: Callable[[list[str]], np.ndarray], bits: int) -> np.ndarray:
    """How many of a text column's hashes fall into each of ``2 ** bits`` buckets, by the hashes' leading bits.

    ``texts`` has one column and ``hashes`` gives the 64-bit hashes of a list
    of texts.  Every task counts into its own table, whose pieces are then
    summed piece by piece, so what is shuffled doesn't depend on the texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, run in slabs(batch.iloc[:, 0]):
                seen += np.bincount((hashes(run) >> np.uint64(64 - bits)).astype(np.int64), minlength=len(seen))
        if seen.any():
            yield pd.DataFrame({"piece": range(len(seen) // PIECE), "seen": [p.tobytes() for p in seen.reshape(-1, PIECE)]})

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PIECE, np.int64)
        for counts in pieces["seen"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"piece": pieces["piece"][:1], "seen": [total.tobytes()]})

    schema = "piece int, seen binary"
    total = np.zeros((1 << bits) // PIECE * PIECE, np.int64).reshape(-1, PIECE)
    for row in texts.mapInPandas(count, schema).groupBy("piece").applyInPandas(add, schema).collect():
        total[row["piece"]] = np.frombuffer(row["seen"], np.int64)
    return total.ravel()


def bitmap(items: DataFrame, n_bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``2 ** n_bits`` bits with the bit of every 64-bit hash in the only column of ``items`` set."""
    place = F.shiftrightunsigned(items.columns[0], 64 - n_bits)
    pages = items.groupBy(F.shiftright(place, PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(F.pmod(place, F.lit(1 << PAGE_BITS))).alias("bits"))
    out = np.zeros((1 << n_bits - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for row in pages.collect():
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether hashes may be in the bitmap; always true for those that are."""
    place = (hashes.view(np.uint64) >> np.uint64(65 - len(bits).bit_length() - 3)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def is_named(key: str, names: DataFrame) -> Column:
    """Whether a column's value is in the only column of ``names``; true for a few others too.

    Every task gets a bitmap of the names, which has no more than 16 to 32 bits per name.
    """
    n_bits = min(max(names.count().bit_length() + 4, PAGE_BITS), BITMAP_BITS)
    bits = bitmap(names.select(F.xxhash64(names.columns[0])), n_bits)

    @F.pandas_udf("boolean")
    def named(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits, hashes.to_numpy()))

    return named(F.xxhash64(key))


def rows_named(rows: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Rows whose key is in the only column of ``names``, and a few others, so that most of the rest is never shuffled for a join."""
    return rows.where(is_named(key, names))
