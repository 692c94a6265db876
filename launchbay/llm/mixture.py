"""Sample a corpus so that its tokens follow target shares of source, language and topic.

Tokens are summed by source, language and topic.  Iterative proportional
fitting scales these cells until each of the three marginals has its target
shares.  A document's chance to be drawn is its cell's fitted weight over its
actual weight, calibrated to a token budget.  Everything is built from
Spark's own operations.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.session import read_table, shared_dir

FLATTENING = 0.7  # target share is proportional to actual share to this power
BUDGET = 0.5  # share of all tokens to draw
TOLERANCE = 1e-3
MOST_ROUNDS = 100
FEW_CELLS = 100_000


def text_topic(text: Column) -> Column:
    """Coarse topic of a text by telling marks: legal notices, contact details, tables, or prose."""
    return (
        F.when(text.contains("icensed under") | text.contains("ights reserved"), "legal")
        .when(text.contains("@"), "contact").when(text.contains(" | "), "table").otherwise("prose")
    )


def text_tokens(text: Column) -> Column:
    """Estimated tokens: four characters each, at least one for any text that isn't empty."""
    return F.ceil(F.coalesce(F.length(text), F.lit(0)) / 4)


def flattened_shares(cells: DataFrame, marginal: str, power: float = FLATTENING) -> DataFrame:
    """Target shares that favour small groups: ``marginal`` and ``target``, summing to 1."""
    sums = cells.groupBy(marginal).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised")).where("raised > 0")
    return sums.select(marginal, (F.col("raised") / sums.agg(F.sum("raised")).scalar()).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``weight`` to the cells: token shares scaled to all target marginals.

    ``cells`` has the marginals' columns and ``tokens``; each target has its
    marginal's column and ``target``.  Cells without a target get no weight.
    Targets that contradict each other never agree; the fit then ends after
    100 rounds with the last marginal met, and says so in a warning.
    """
    shared_dir(cells.sparkSession)
    now = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for marginal, target in targets.items():
        now = now.join(target.withColumnRenamed("target", f"target_{marginal}"), marginal)
    now = now.checkpoint()
    for _ in range(MOST_ROUNDS):
        start = now.withColumn("before", F.col("weight"))
        for marginal in targets:
            sums = start.groupBy(marginal).agg(F.sum("weight").alias("sum"))
            start = start.join(sums, marginal).withColumn(
                "weight", F.col("weight") * F.col(f"target_{marginal}") / F.col("sum")).drop("sum")
        now = start.checkpoint()
        moved = now.agg(F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()[0]
        now = now.drop("before")
        if moved is None or moved < tolerance:
            break
    else:
        warnings.warn(f"the targets contradict each other: weights still move by {moved:.2g} a round", stacklevel=2)
    return now.select(*cells.columns, "weight")


def calibrate(weighted: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Add ``probability``: proportional to weight over tokens, at most 1, drawing ``budget`` of all tokens on average."""
    ratio = F.col("weight") / F.col("tokens")
    total = weighted.agg(F.sum("tokens")).first()[0] or 0
    factor, full = 0.0, -1.0
    while True:
        capped = ratio * F.lit(factor) >= 1
        row = weighted.agg(F.coalesce(F.sum(F.when(capped, F.col("tokens"))), F.lit(0)).alias("full"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("rest")).first()
        if row["full"] == full or not row["rest"]:  # no further cell is drawn whole
            return weighted.withColumn("probability", F.least(F.lit(1.0), ratio * F.lit(factor)))
        full = row["full"]
        factor = (budget * total - full) / row["rest"]


def sample_mixture(documents: DataFrame, power: float = FLATTENING, budget: float = BUDGET, seed: int = 0) -> DataFrame:
    """Documents drawn to the flattened mixture, with the ``probability`` they had.

    Null sources and languages are groups of their own.  Documents without
    text have no tokens and are never drawn.  The draw hashes the id, so a
    rerun draws the same documents, and repeated rows are drawn together.  A
    ``probability`` that the documents have already is replaced.
    """
    keys = {
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
        "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "_topic": text_topic(F.coalesce("text", F.lit(""))),
    }
    keyed = documents.withColumns(keys)
    shared_dir(documents.sparkSession)
    cells = keyed.groupBy(*keys).agg(F.sum(text_tokens(F.col("text"))).alias("tokens")).checkpoint()
    weighted = calibrate(rake(cells, {k: flattened_shares(cells, k, power) for k in keys}), budget)
    weights = weighted.select(*keys, F.col("probability").alias("_probability"))
    if weights.count() <= FEW_CELLS:  # then the documents needn't be shuffled
        weights = F.broadcast(weights)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(2.0**53)
    return (
        keyed.join(weights, list(keys))
        .where((chance < F.col("_probability")) & (F.length("text") > 0))
        .select(*(c for c in documents.columns if c != "probability"), F.col("_probability").alias("probability"))
    )


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn to the production mixture."""
    return sample_mixture(read_table(spark, base_dir, "documents"))
