"""What the corpus operators share: connected components, span digests and a per-word memo."""

from __future__ import annotations

import ctypes
import weakref
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.checkpoints import settle


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) of all nodes of the edges ``a``, ``b``.

    Every round ties each node's neighbours to its smallest one, first the larger neighbours, then the
    smaller, until only stars remain. No round holds a node's neighbours together.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    known = None
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", "least")).where("node != root").distinct())
        edges = settle(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.union(edges.select("root", "root").distinct())
        known = state


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def digest_spans(df: DataFrame, kinds: tuple[str, ...], id_col: str = "doc_id") -> DataFrame:
    """Counts of the base ``kinds``, a digest of their spans and all spans as text.

    ``df`` has an array ``spans`` of kind, start, end, ordered by start and then by kind.
    """
    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return df.select(id_col, *counts, F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


class WordMemo(dict):
    """Per-word results kept for the life of a Python worker.

    A corpus repeats its words, so work done once per distinct word replaces work per occurrence. All
    memos of a worker are emptied when they hold more than ``limit`` words together, so that what earlier
    jobs left in a reused worker makes room.
    """

    known: list[weakref.ref] = []

    def __init__(self, compute: Callable[[str], object], limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        WordMemo.known = [own for own in WordMemo.known if own() is not None] + [weakref.ref(self)]

    def __missing__(self, word: str):
        found = self.compute(word)
        if len(word) <= 64:
            self[word] = found
        return found

    def trim(self) -> None:
        memos = [own() for own in WordMemo.known]
        if sum(map(len, filter(None, memos))) > self.limit:
            for memo in filter(None, memos):
                memo.clear()

    @classmethod
    def release(cls) -> None:
        """Empty all memos of the worker and hand freed memory back to the system."""
        for memo in filter(None, [own() for own in cls.known]):
            memo.clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def releasing(work: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``work`` for Arrow functions whose worker keeps no memory once the task ends.

    Spark reuses its Python workers, so what each stage of a long job left there would add up.
    """
    def run(*given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(*given)
        finally:
            WordMemo.release()

    return run
