"""Full-text search of launches by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, marks and digits, lower-cased; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1), F.array().cast("array<string>"))


def word_weights(launches: DataFrame) -> DataFrame:
    """``word``, ``id`` and ``weight``: what a launch scores for each of its words.

    ``launches`` has one row per ``id`` with its ``words``.
    """
    n, mean = launches.agg(F.count("*"), F.avg(F.size("words"))).first()
    counts = launches.select("id", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("word", "id", "length").agg(
        F.count("*").alias("f"))
    holding = counts.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    share = (K1 + 1) * F.col("f") / (F.col("f") + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    return counts.join(holding, "word").select("word", "id", (rarity * share).alias("weight"))


def search(texts: DataFrame, launches: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best launches for every distinct ``text``: ``text, rank, id, score``.

    A launch scores the sum of its weights for the text's distinct words; equal
    scores, to six decimals, are in the order of ids.  Texts travel as digests
    and are put back at the end, so long ones are not shuffled with every match.
    """
    queries = texts.where("text IS NOT NULL").select("text").distinct().withColumn("query", F.sha2("text", 256))
    asked = queries.select("query", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    scores = asked.join(word_weights(launches), "word").groupBy("query", "id").agg(F.round(F.sum("weight"), 6).alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return queries.join(best, "query").select("text", "rank", "id", "score")
