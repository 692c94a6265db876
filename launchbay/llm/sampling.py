"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def crc_remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's text modulo ``divisor``: a fixed split of the rows into folds."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(divisor))


def sample_per_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Keys and labels of at most ``per_label`` rows of each non-null label, chosen by a hash of the key.

    A label's rows are first thinned to a few times the limit by their share
    of the hash range, so the ranking that follows is small however many rows
    a label has.  Only the thinned rows are shuffled: the labels' sizes, one
    row per label, are sent to the rows.
    """
    labelled = rows.where(F.col(label).isNotNull()).select(key, label)
    sizes = labelled.groupBy(label).agg(F.count("*").alias("_n"))
    thinned = labelled.join(F.broadcast(sizes), label).where(F.pmod(F.xxhash64(key), F.col("_n")) < 4 * per_label)
    order = Window.partitionBy(label).orderBy(F.xxhash64(key, F.lit(1)), key)
    return thinned.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_label).select(key, label)


def labelled_texts(texts: DataFrame, labelled: DataFrame, key: str, label: str, per_label: int) -> list[Row]:
    """``key``, ``text`` and ``label`` of the sampled rows, in key order.

    The sample is as small as its limit says, so it is sent to the texts
    instead of shuffling them.
    """
    chosen = F.broadcast(sample_per_label(labelled, key, label, per_label))
    return texts.select(key, "text").join(chosen, key).orderBy(key).collect()
