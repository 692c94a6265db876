"""Rejection by a language model trained on the real tables; the unknown texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from launchbay.llm import language
from launchbay.session import read_table


def test_unknown_scripts_and_random_letters_are_rejected(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.1", "documents")
    model = language.train_on(documents)
    rng = random.Random(1)
    odd = [(" ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)),)
           for letters in ("абвгдежзийклмнопрстуфхцчшщыэюя", "abcdefghijklmnopqrstuvwxyz") for n in (30, 100, 500, 2000)]
    found = spark.createDataFrame(odd, "text string").select(language.identify(model, F.col("text")).alias("x"))
    assert all(r.x.rejected for r in found.collect())
    held_out = documents.where((F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2) & F.col("text").rlike("[a-z]"))
    share = held_out.select(F.avg(language.identify(model, F.col("text"))["rejected"].cast("int"))).first()[0]
    assert share < 0.002
