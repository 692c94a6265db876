"""URL filter: explicit host and path rules first, then the host's shrunken reputation.

Pages that a rule decides are labelled outcomes.  Each host's rate of allowed
pages is shrunk toward its registered domain's, that toward its suffix's, and
that toward the rate of all labelled pages, each level being a beta prior for
the one below.  A page without a rule is blocked when its host's rate is low
beyond doubt: when even the posterior's upper bound is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.session import read_table

ALLOW, BLOCK = "allow", "block"

# (host, path, verdict): a rule covers its host, all subdomains, and the paths that start with its path.
RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

PRIOR_PAGES = 10.0  # how many pages of its own a level needs to count as much as the level above
DEVIATIONS = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):  # the longest is asked first
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_levels(host: Column) -> dict[str, Column]:
    """The host, its registered domain (last two labels) and its suffix (last label)."""
    return {"host": host, "domain": F.substring_index(host, ".", -2), "suffix": F.substring_index(host, ".", -1)}


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior of every host's rate of good pages.

    ``outcomes`` has ``host`` and ``good`` (1, 0, or null for pages without
    an outcome).  Returns ``host``, ``rate`` and ``upper``, the posterior
    mean and its upper bound.  Counts are summed per host before anything
    else, so a host with most of the pages is one row.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    hosts = hosts.withColumns({k: v for k, v in host_levels(F.col("host")).items() if k != "host"})

    # hosts differ, so even many pages of one say only so much about its neighbours
    hosts = hosts.withColumn("w_host", F.col("n") * PRIOR_PAGES / (F.col("n") + PRIOR_PAGES)).withColumn(
        "g_host", F.when(F.col("n") > 0, F.col("w_host") * F.col("k") / F.col("n")).otherwise(0.0))

    def totals(*keys: str) -> DataFrame:
        name = keys[0] if keys else "all"
        return hosts.groupBy(*keys).agg(F.sum("w_host").alias(f"w_{name}"), F.sum("g_host").alias(f"g_{name}"))

    known = hosts.join(totals("domain"), "domain").join(totals("suffix"), "suffix")
    w_all, g_all = (totals().select(c).scalar() for c in ("w_all", "g_all"))
    # each level adds the pages that the level below doesn't have, so every page counts once
    rate = (g_all - F.col("g_suffix") + 1) / (w_all - F.col("w_suffix") + 2)
    for level, below in (("suffix", "domain"), ("domain", "host")):
        w, g = (F.col(f"{c}_{level}") - F.col(f"{c}_{below}") for c in "wg")
        rate = (g + PRIOR_PAGES * rate) / (w + PRIOR_PAGES)
    rate = (F.col("k") + PRIOR_PAGES * rate) / (F.col("n") + PRIOR_PAGES)
    doubt = F.sqrt(rate * (1 - rate) / (F.col("n") + PRIOR_PAGES + 1))
    return known.select("host", rate.alias("rate"), F.least(rate + DEVIATIONS * doubt, F.lit(1.0)).alias("upper"))


def judge_urls(pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] | None = None,
               threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``reputation`` to pages.

    Null and malformed URLs share the empty host, whose reputation is that of
    all labelled pages.  Without any labelled page everything is allowed.
    """
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn(
        "_fit", fitting_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    good = F.when(F.col("_fit").isNotNull(), (F.col("_fit.verdict") == ALLOW).cast("int"))
    known = reputations(judged.select("host", good.alias("good"))).select(
        "host", F.col("rate").alias("_rate"), F.col("upper").alias("_upper"))
    by_host = F.when(F.col("_upper") < threshold, BLOCK).otherwise(ALLOW)
    return (
        judged.join(known, "host", "left")
        .withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", by_host), "reputation": F.col("_rate")})
        .drop("_fit", "_rate", "_upper")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "reputation")
