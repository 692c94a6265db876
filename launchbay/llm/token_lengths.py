"""Exact histogram of encoded document lengths, answering every context limit at once."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchbay.session import read_table, shared_dir

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# How the vocabulary's rank file splits text into pieces before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the pieces above mean it, in runs that are too long for their look-ahead.
LONG_SPACE = re.compile("[\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

BLOCK = 1024


def long_runs(text: str) -> Iterator[tuple[bool, str]]:
    """Cut a text around very long runs of white space, where pieces end anyway: whether a part is such a run, and the part.

    The last character of a run belongs to the text that follows it.
    """
    at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield False, text[at : run.start()]
        yield True, text[run.start() : end]
        at = end
    yield False, text[at:]


def token_count(text: Column, vocabulary: bytes) -> Column:
    """Number of tokens of a text column under a byte-pair rank file's content; null texts have none."""

    @F.pandas_udf("long")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encode, encode_run = (
            tiktoken.Encoding("ranks", pat_str=pieces, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for pieces in (PIECES, r"\s+"))
        for batch in batches:
            yield pd.Series([sum(len(encode_run(part) if is_run else encode(part)) for is_run, part in long_runs(t))
                             if isinstance(t, str) else 0 for t in batch], dtype="int64")

    return udf(text)


def length_histogram(lengths: DataFrame, n_tokens: str) -> DataFrame:
    """Totals for every context limit, one row for each length that occurs.

    Read a row as the context limit ``n_tokens``:

    - ``documents``: documents of exactly this length
    - ``fitting``, ``fitting_share``: documents no longer than the limit, and
      their share, so the first row with a share of q or more is quantile q
    - ``longer``: documents that the limit truncates
    - ``tokens``: tokens in documents of this length or longer
    - ``truncated_tokens``: tokens left when every document is cut to the limit

    A limit between two rows has the lower row's ``longer``; each token of
    limit above that row adds ``longer`` tokens.  Sums run in blocks of
    lengths, so no task sees the whole histogram.
    """
    shared_dir(lengths.sparkSession)
    exact = lengths.groupBy(F.col(n_tokens).alias("n_tokens")).agg(F.count("*").alias("documents")).withColumn(
        "block", F.floor(F.col("n_tokens") / BLOCK)).checkpoint()
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = exact.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    above = blocks.select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    suffix = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    at_least = F.sum("documents").over(suffix) + F.col("documents_above")
    tokens = F.sum(F.col("documents") * F.col("n_tokens")).over(suffix) + F.col("tokens_above")
    return (
        exact.join(above, "block")
        .withColumn("longer", at_least - F.col("documents")).withColumn("tokens", tokens)
        .select(
            "n_tokens", "documents", (F.col("all_documents") - F.col("longer")).alias("fitting"),
            (1 - F.col("longer") / F.col("all_documents")).alias("fitting_share"), "longer", "tokens",
            (F.col("all_tokens") - F.col("tokens") + F.col("n_tokens") * (F.col("longer") + F.col("documents"))
             ).alias("truncated_tokens"))
    )


def document_token_lengths(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length histogram of all documents, encoded with the vocabulary in ``tokenizer_dir``.

    The folder defaults to the environment variable TOKENIZER_DIR and is read
    once, where the job starts.  Null and empty texts have length 0; an empty
    table gives no rows.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        vocabulary = f.read()
    documents = read_table(spark, base_dir, "documents")
    return length_histogram(documents.select(token_count(F.col("text"), vocabulary).alias("n_tokens")), "n_tokens")
