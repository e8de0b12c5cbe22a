"""Exact duplicates by 128-bit content hash, with the texts themselves compared inside each hash.

Texts are aggregated before they are shuffled, so copies that lie together travel once and a text that
a third of all rows hold costs no task more than any other. Only the hashes come back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import documents
from ledgerlake.operators.checkpoints import settle


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 of the text in UTF-8."""
    return F.unhex(F.md5(text.cast("binary")))


def find_copies(docs: DataFrame, keep: str = "first", id_col: str = "doc_id", text_col: str = "text",
                hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are copies when their texts are equal byte for byte; a null text counts as empty. Of each group
    the row with the smallest id stays, or with ``keep="last"`` the largest. Rows repeated under one id
    count towards the size and share their verdict, so all of them stay if that id does. A row without an
    id goes if any copy has one; if none has, all stay and ``keep_id`` is null.
    """
    best = {"first": F.min, "last": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", hashed(F.col("text")))
    texts = rows.groupBy("hash", "text").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    hashes = settle(texts.groupBy("hash").agg(F.count("*").alias("texts"), F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
                    .where("texts > 1 or group_size > 1"))
    found = rows.select("id", "hash", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")).join(hashes.where("texts = 1"), "hash", "left")
    clashing = hashes.where("texts > 1").select("hash")
    if not clashing.isEmpty():  # different texts under one hash: their rows are told apart by the text
        told = rows.join(clashing, "hash").join(texts.join(clashing, "hash", "left_semi"), ["hash", "text"]).select(
            "id", "hash", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), F.lit(1).alias("texts"), "keep_id", "group_size")
        found = found.join(clashing, "hash", "left_anti").unionByName(told)
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents; the last one of each group stays."""
    return find_copies(documents(spark, sf_dir), keep="last")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
