"""Language and toxicity models, judged on texts that they were not trained on (all made up)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from launchbay.llm import language, toxicity

WORDS = {
    "en": "the and with that house river thing walking under should people ship because three".split(),
    "de": "der und mit das haus fluss ding gehen unter sollte leute schiff weil drei für über".split(),
}


def sentence(rng, words, n=30):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_and_rejection(documents):
    rng = random.Random(1)
    texts = [(sentence(rng, WORDS[lang]), lang) for lang in ("en", "de") for _ in range(40)]
    model = language.fit_languages(*map(list, zip(*texts, strict=True)))
    odd = [sentence(rng, WORDS["en"]), sentence(rng, WORDS["de"]).upper(), None, "", "12 34 !!", "ъыэ щжю яцч " * 20,
           sentence(rng, WORDS["en"], 20_000)]
    rows = documents(odd).withColumn("x", language.identify(model, F.col("text"))).orderBy("doc_id").select("x.*").collect()
    assert [r.lang for r in rows[:5]] == ["en", "de", "und", "und", "und"] and rows[6].lang == "en"
    assert [r.rejected for r in rows] == [False, False, True, True, True, True, False]
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_table_without_labels(documents):
    model = language.train_on(documents(["some text here", None]))
    assert documents(["abc"]).select(language.identify(model, F.col("text")).alias("x")).first().x.lang == "und"
    assert documents([]).select(language.identify(model, F.col("text"))).count() == 0


def toxic_text(rng, insult, group):
    """Made up for the test: harmful only when an insult stands beside a group's name."""
    words = [rng.choice(WORDS["en"]) for _ in range(40)] + ["muppet"] * insult + ["plumbers"] * group
    rng.shuffle(words)
    return " ".join(words)


def test_pairs_of_terms_decide():
    rng = random.Random(2)
    cases = [(i, g) for i in (0, 1) for g in (0, 1)] * 150
    model = toxicity.fit_toxicity([toxic_text(rng, *c) for c in cases], [i * g for i, g in cases])
    fresh = [(i, g) for i in (0, 1) for g in (0, 1)] * 20
    assert [int(s >= 0.5) for s in model.score([toxic_text(rng, *c) for c in fresh])] == [i * g for i, g in fresh]


def test_toxicity_of_odd_texts(documents):
    model = toxicity.fit_toxicity(["you muppet", "good day"] * 30, [1, 0] * 30)
    rows = documents([None, "", "MUPPET!", "x " * 50_000]).select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s"))
    scores = [r.s for r in rows.orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and scores[2] > scores[0] and all(0 <= s <= 1 for s in scores)
    assert toxicity.fit_toxicity([], []).score(["any"])[0] < 0.5


def test_toxicity_learns_pairs_that_say_nothing_alone():
    rng = random.Random(4)

    def text():
        """Made up for the test: toxic if both of two words are there, or neither."""
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = [f"word{rng.randrange(60)}" for _ in range(20)] + ["alpha"] * first + ["bravo"] * second
        return " ".join(rng.sample(words, len(words))), int(first == second)

    rows = [text() for _ in range(1500)]
    model = toxicity.fit_toxicity([t for t, _ in rows[:1000]], [label for _, label in rows[:1000]])
    scores = model.score([t for t, _ in rows[1000:]])
    assert sum((s >= 0.5) == label for s, (_, label) in zip(scores, rows[1000:], strict=True)) > 475
