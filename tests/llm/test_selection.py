"""URL verdicts, leaked test items, token lengths, mixtures and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from launchbay.llm import contamination, mixture, token_lengths, url_reputation


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.ORG/es/1?q", "x://example.org/en/1", "http://example.org#/es/", "https://b.com/fr/", "c.com/fr/",
            None, "http://notexample.org/es/", "http://É.net/de/?a://b.com/fr/", "http://org/a\nb#c"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rate string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_reputation.judge_urls(pages).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/1", "example.org/en/1"),
        2: ("example.org", "", None), 3: ("b.com", "/fr/", "com/fr/"), 4: ("", "", None), 5: ("", "", None),
        6: ("notexample.org", "/es/", "org/"), 7: ("É.net", "/de/", None), 8: ("org", "/a\nb", "org/")}


def test_host_reputation_is_shrunk(spark):
    rows = [("bad.a.x", 0)] * 60 + [("new.a.x", None)] + [("good.b.x", 1)] * 60 + [("one.b.x", 0)] + [("else.y", None)]
    known = {r.host: r for r in url_reputation.reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert known["bad.a.x"].upper < 0.2 < known["new.a.x"].upper
    assert known["bad.a.x"].rate < known["new.a.x"].rate < known["else.y"].rate < known["one.b.x"].rate < known["good.b.x"].rate


def test_pages_count_once(spark):
    rows = [("only.here.x", 0)] * 5 + [("good.b.y", 1)] * 5
    known = {r.host: r for r in url_reputation.reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    # the other host's five good pages count for 10 / 3; then come its own five bad ones
    prior = (10 / 3 + 1) / (10 / 3 + 2)
    assert abs(known["only.here.x"].rate - 10 * prior / 15) < 1e-9 and known["only.here.x"].upper > 0.5


def test_leaked_items(spark, documents, prose):
    items = [prose(i, 30) + ". " + prose(100 + i, 8) + "." for i in range(70)] + ["too short", None]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [prose(500, 300) + " " + items[3].upper() + " " + prose(501, 300), items[5][: len(items[5]) // 2], None, "",
             items[9] + "\n" + items[8], prose(502, 5000), "too short"]
    found = contamination.with_leaks(documents(texts), table).orderBy("doc_id").collect()
    assert [[x.item_id for x in r.leaks] for r in found] == [[3], [], [], [], [8, 9], [], []]
    assert all(x.score > 0.99 for r in found for x in r.leaks)
    assert contamination.with_leaks(documents(texts), table.limit(0)).where("size(leaks) > 0").count() == 0


def test_length_histogram(spark):
    lengths = [0, 0, 3, 7, 7, 1500, 5000]
    rows = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n bigint"), "n").collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.longer == sum(n > r.n_tokens for n in lengths) and r.fitting == len(lengths) - r.longer
        assert r.tokens == sum(n for n in lengths if n >= r.n_tokens)


def test_token_count(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.VOCABULARY_FILE), "rb") as f:
        counted = documents([None, "", "the cat", " "]).select("doc_id", token_lengths.token_count(F.col("text"), f.read()).alias("n"))
    assert [r.n for r in counted.orderBy("doc_id").collect()] == [0, 0, 2, 1]


def test_long_white_space_is_counted(documents):
    """Runs are cut where pieces end, so the count is that of the whole text."""
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.VOCABULARY_FILE), "rb") as f:
        vocabulary = f.read()
    ranks = {token_lengths.base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    whole = tiktoken.Encoding("x", pat_str=token_lengths.PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    texts = [f"a{' ' * 12_000}b", "\n" * 11_000, f" {' ' * 10_000}\n!{' ' * 9_999}\u3000 c", f"x{' ' * 30_000}\nnew"]
    counted = documents([*texts, "a" + " " * 1_500_000 + "b"]).select("doc_id", token_lengths.token_count(F.col("text"), vocabulary).alias("n"))
    got = [r.n for r in counted.orderBy("doc_id").collect()]
    assert got[:-1] == [len(whole(t)) for t in texts] and got[-1] > 1000


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([(a, b, 10 + 50 * (a == "x") * (b == "u")) for a in "xyz" for b in "uv"], "a string, b string, tokens bigint")
    targets = {"a": spark.createDataFrame([("x", 0.2), ("y", 0.3), ("z", 0.5)], "a string, target double"),
               "b": spark.createDataFrame([("u", 0.4), ("v", 0.6)], "b string, target double")}
    fitted = mixture.rake(cells, targets)
    for name, target in targets.items():
        sums = fitted.groupBy(name).agg(F.sum("weight").alias("w")).join(target, name).collect()
        assert all(abs(r.w - r.target) < 2e-3 for r in sums)
    drawn = mixture.calibrate(fitted, 0.5).agg(F.sum(F.col("probability") * F.col("tokens")) / F.sum("tokens"), F.max("probability")).first()
    assert abs(drawn[0] - 0.5) < 1e-6 and drawn[1] <= 1


def test_mixture_of_odd_tables(documents):
    table = documents(["text " * 30, None, "", "@ " * 40] * 50, ["en", None, "de", None] * 50)
    drawn = mixture.sample_mixture(table)
    ids = sorted(r.doc_id for r in drawn.collect())
    assert ids == sorted(r.doc_id for r in mixture.sample_mixture(table).collect()) and {i % 4 for i in ids} == {0, 3}
    assert mixture.sample_mixture(documents([])).count() == 0
    again = mixture.sample_mixture(drawn)  # which has a probability already
    assert again.columns == drawn.columns and again.count() > 0
