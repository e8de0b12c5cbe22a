"""Language and toxicity on held-out texts. The languages, insults and labels are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlake.llm import language as L
from ledgerlake.llm import toxicity as T
from tests.llm.odd_rows import corpus, odd_texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "und", "ge"]}


def sentence(chance: random.Random, lang: str, extra: str = "") -> str:
    words = ["".join(chance.choices(SYLLABLES[lang], k=3)) for _ in range(12)]
    return " ".join([*words[:6], *filter(None, [extra]), *words[6:]]) + "."


def test_language_of_held_out_texts(spark):
    chance = random.Random(1)
    rows = [(i, sentence(chance, lang), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (None, None, "aa"), (900, "text", None)], "doc_id long, text string, lang string")
    model = L.learn_languages(docs.where("doc_id < 150 or doc_id is null"))
    found = L.identify_language(docs.where("doc_id between 150 and 199"), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() == 50
    odd = {row["doc_id"]: row["lang_pred"] for row in L.identify_language(corpus(spark, odd_texts()), model).collect()}
    assert len(odd) == len(odd_texts()) and {odd[0], odd[1], odd[2]} == {"und"}


def test_toxicity_of_held_out_texts_and_its_place(spark):
    chance = random.Random(2)
    texts = [" ".join(sentence(chance, "aa", f"zork{chance.choice(SYLLABLES['bb'])}" if toxic and k == 2 else "") for k in range(5))
             for i in range(400) for toxic in [i % 4 == 0]]
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    docs = corpus(spark, texts)
    model = T.learn_toxicity(docs.where("doc_id < 300"), labels)
    for row in T.score_toxicity(docs.where("doc_id >= 300"), model).collect():
        assert row["predicted"] == (row["doc_id"] % 4 == 0)
        if row["predicted"]:
            assert "zork" in texts[row["doc_id"]][row["worst_start"]:row["worst_end"]]
    odd = T.score_toxicity(corpus(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= row["score"] < 0.5 for row in odd)
    assert T.learn_toxicity(docs.limit(0), labels).weights == {}


def test_toxicity_hardly_shifts_with_a_smaller_sample(spark):
    """Half of the clean documents hold the word that most toxic ones hold, so the score depends on their share."""
    chance = random.Random(3)
    toxic = [i % 10 == 0 for i in range(2000)]
    texts = [sentence(chance, "aa", "zorkel" if chance.random() < (0.9 if bad else 0.15) else "") for bad in toxic]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    docs = corpus(spark, texts)
    probe = corpus(spark, ["kalomi zorkel katumi."])
    whole, part = (T.score_toxicity(probe, T.learn_toxicity(docs, labels, docs_per_label=cap)).first()["score"] for cap in (2000, 200))
    assert abs(whole - part) < 0.1
