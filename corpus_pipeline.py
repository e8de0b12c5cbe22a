"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder of the tables.
All but the last return the columns of ``documents``. A document without an id passes the stages that
pick documents by id; an empty table stays empty throughout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import find_leaks
from ledgerlake.llm.language import UNDETERMINED, identify_language, learn_languages
from ledgerlake.llm.line_dedup import build_index, drop_repeated_lines
from ledgerlake.llm.near_duplicates import join_similar
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.shared import documents
from ledgerlake.operators.checkpoints import settle


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in none of the languages that ``lang`` names."""
    languages = learn_languages(docs, keep_out=5)
    foreign = F.col("lang_pred") == UNDETERMINED
    for language, least in languages.least_known.items():
        foreign |= (F.col("lang_pred") == language) & (F.col("known_share") < least)
    return docs.join(identify_language(docs, languages).where(foreign).select("doc_id"), "doc_id", "left_anti")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least three documents hold, except in the last of them; lengths follow the texts."""
    kept = drop_repeated_lines(docs, build_index(docs))
    return kept.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each component of texts that share 80 in 100 five-word shingles."""
    copies = join_similar(docs, percent=80, shingle_words=5).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to shared storage before the next reads it."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
