from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.shared import documents


def test_stages_keep_the_columns_and_most_documents(spark, tiny_dir):
    docs = given = documents(spark, tiny_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny_dir).cache()
        assert kept.columns == given.columns
        assert kept.count() >= 0.8 * docs.count()
        docs = kept
    packed = corpus_pipeline.pack(spark, docs, tiny_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_texts_in_an_unlisted_language_go_and_clean_ones_stay(spark, small_dir):
    """The foreign texts are made up for the test."""
    foreign = [
        "Il treno per Milano parte ogni mattina alle sette e arriva dopo due ore, ma oggi gli operai sono in sciopero e nessuno sa quando torneranno.",
        "De kinderen spelen buiten in de tuin terwijl hun ouders binnen koffie drinken en praten over het weer van de afgelopen weken.",
        "Ontem à noite não conseguimos dormir porque os vizinhos fizeram muito barulho até às três da manhã e ninguém chamou a polícia.",
        "Dzieci poszły wczoraj do szkoły, chociaż padał śnieg i wszystkie drogi w mieście były zamknięte od samego rana.",
    ]
    given = documents(spark, small_dir)
    added = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.keep_known_languages(spark, given.unionByName(added, allowMissingColumns=True), small_dir).cache()
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * given.count()
