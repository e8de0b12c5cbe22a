"""Small made-up corpora with nulls, empty, blank, repeated and very long texts, and clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, node string, place string, root int"  # the last three clash with inner names


def corpus(spark: SparkSession, texts: list[str | None], last_id: int | None = None) -> DataFrame:
    rows = [(i, text, "x", None, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows if last_id is None else [*rows[:-1], (None, *rows[-1][1:])], SCHEMA).repartition(3)


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    chance = random.Random(seed)
    return [f"w{chance.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    long = " ".join(prose(1, 30_000))
    return [None, "", " \n\t ", "one", "ONE", "short text", "short text", "ß é\n漢字 🙂", long, long + " end", "a\nb\n\nc"]
