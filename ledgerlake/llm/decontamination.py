"""Benchmark passages in a corpus, found by spaced seeds and verified word by word.

A seed is a fixed mask over consecutive words: it hashes the selected positions and ignores the others,
so a replaced word spoils only the seeds that select it. Any 13 words that differ from a benchmark in up
to two places still agree on a whole seed. Seeds of all corpus positions pass a bitmap of fixed size that
holds the benchmark's; only those that pass are joined and verified.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import documents
from ledgerlake.operators.checkpoints import settle

WINDOW, REPLACED = 13, 2
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
BITMAP_WORDS = 1 << 16


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def seeds(texts: DataFrame) -> DataFrame:
    """One row per word position of ``words``, with the hash of each mask laid there (``seed_0``, ..).

    ``padded`` has the words between as many NULLs as :func:`around` looks beyond them.
    """
    beyond = F.array_repeat(F.lit(None).cast("string"), WINDOW - 1)
    placed = texts.where(F.size("words") >= WINDOW).withColumn("padded", F.concat(beyond, "words", beyond)).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - min(map(max, MASKS)) - 1)))
    hashes = [F.xxhash64(F.lit(number), *(F.get("words", F.col("place") + at) for at in mask)).alias(f"seed_{number}")
              for number, mask in enumerate(MASKS)]
    return placed.select("*", *hashes)


def around(place: Column) -> Column:
    """The words of all windows that hold the one at ``place``; NULL beyond the text.

    A slice compiles into the same step as the explosion of places. A lambda would not, and every place that
    passes the bitmap would wait for it in memory with a copy of the whole text.
    """
    return F.slice("padded", place + 1, 2 * WINDOW - 1)


def bits(seed: Column) -> tuple[tuple[Column, Column], ...]:
    """Two places of a seed in the bitmap, each a word and a bit in it."""
    return tuple((F.shiftrightunsigned(seed, shift).bitwiseAND(F.lit(BITMAP_WORDS - 1)).cast("int"),
                  F.shiftrightunsigned(seed, shift + 16).bitwiseAND(F.lit(63)).cast("int")) for shift in (0, 24))


def seed_bitmap(known: DataFrame) -> DataFrame:
    """One row with the bitmap of all seeds, an array of ``BITMAP_WORDS`` numbers whatever their count."""
    ones = F.explode(F.array(*(F.struct(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("ones"))
                               for word, bit in bits(F.col("seed"))))).alias("own")
    zeros = known.sparkSession.range(BITMAP_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("ones"))
    filled = known.select(ones).select("own.*").union(zeros).groupBy("word").agg(F.bit_or("ones").alias("ones"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "ones"))), lambda w: w["ones"]).alias("bitmap"))


def agreement(own: Column, other: Column) -> Column:
    """Most words in agreement over all windows of two aligned stretches."""
    equal = F.zip_with(own, other, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    windows = F.transform(F.sequence(F.lit(1), F.lit(WINDOW)),
                          lambda start: F.aggregate(F.slice(equal, start, WINDOW), F.lit(0), lambda total, one: total + one))
    return F.array_max(windows)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold 13 consecutive words of a benchmark item, up to two of them replaced.

    Returns one row per such pair: the document's id, ``item_id`` (the smallest among items of equal words),
    ``n_places`` (word positions where a seed was verified) and ``n_equal`` (words in agreement in the best
    window, 11 to 13). Case, punctuation and white space do not count. Texts and items of fewer than 13
    words, null ones included, leak nothing, and a document without an id is not listed. Rows with the same
    id count as one document. Further columns are ignored.
    """
    items = (benchmark.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("words"))
             .groupBy("words").agg(F.min("item_id").alias("item_id")))
    stacked = F.explode(F.array(*(F.col(f"seed_{n}") for n in range(len(MASKS))))).alias("seed")
    known = settle(seeds(items).select("item_id", around(F.col("place")).alias("item_words"), stacked).distinct())

    bitmap = seed_bitmap(known.select("seed").distinct()).scalar()
    set_bit = lambda word, bit: F.call_function("shiftrightunsigned", F.get(bitmap, word), bit).bitwiseAND(F.lit(1)) == 1
    maybe = [functools.reduce(Column.__and__, (set_bit(*place) for place in bits(F.col(f"seed_{n}")))) for n in range(len(MASKS))]
    own = docs.select(F.col(id_col).alias("doc_key"), words(F.col(text_col)).alias("words")).where("doc_key is not null")
    hits = (seeds(own).where(functools.reduce(Column.__or__, maybe))
            .select("doc_key", "place", around(F.col("place")).alias("doc_words"), stacked)
            .join(known, "seed"))
    return (hits.select("doc_key", "item_id", "place", agreement(F.col("doc_words"), F.col("item_words")).alias("equal"))
            .where(F.col("equal") >= WINDOW - REPLACED)
            .groupBy("doc_key", "item_id").agg(F.count_distinct("place").alias("n_places"), F.max("equal").alias("n_equal"))
            .withColumnRenamed("doc_key", id_col))


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item each comes from."""
    return find_leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
