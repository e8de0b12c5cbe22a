"""Reversible removal of lines that many documents repeat.

The index has two parts. ``references`` is exact: one row per line key and document holding it, so
counts follow from it and a document can leave the index as it came. ``filters`` holds a sharded
cuckoo filter of the repeated keys, a few bytes each. Lines meet their shard's filter first; only
those that pass, nearly all of them repeated, go on to the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import documents, releasing
from ledgerlake.operators.checkpoints import settle

BLANKS = b" \t\n\x0b\x0c\r"
SPREAD = 16  # tasks that share the lookups of one shard, as one line may be in most documents


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer blanks and ASCII case; None for a short line."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """Key sets in which a key costs about two bytes, with deletion.

    Full tables are followed by further ones. A lookup never misses a key it holds; it wrongly finds
    about one absent key in 8,000 per table. Insert a key once only, and delete only what was inserted.
    """

    BUCKETS, SLOTS, KICKS = 1 << 11, 4, 200

    def __init__(self, blob: bytes = b""):
        self.tables = np.frombuffer(blob, np.uint16).reshape(-1, self.BUCKETS, self.SLOTS).copy()

    def spots(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), "<u4").reshape(-1, 4)
        marks = (words[:, 1] % 0xFFFF + 1).astype(np.uint16)
        first = words[:, 2] % self.BUCKETS
        return marks, first, first ^ self.jump(marks)

    def jump(self, marks: np.ndarray) -> np.ndarray:
        return marks.astype(np.uint32) * np.uint32(0x5BD1E995) % np.uint32(self.BUCKETS)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        marks, first, second = self.spots(keys)
        for table in self.tables:
            found |= (table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)
        return found

    def insert(self, keys: list[bytes]) -> None:
        for mark, first, second in zip(*self.spots(keys)) if keys else ():
            if not any(self.place(table, mark, first, second) for table in self.tables[-1:]):
                self.tables = np.concatenate([self.tables, np.zeros((1, self.BUCKETS, self.SLOTS), np.uint16)])
                self.place(self.tables[-1], mark, first, second)

    def place(self, table: np.ndarray, mark: np.uint16, first: int, second: int) -> bool:
        """Place a mark, moving others to their second bucket; a table without room stays as it was."""
        for bucket in (first, second):
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = mark
                return True
        moved, bucket = [], second
        for turn in range(self.KICKS):
            slot = turn % self.SLOTS
            moved.append((bucket, slot, table[bucket, slot]))
            mark, table[bucket, slot] = table[bucket, slot], mark
            bucket = int(bucket ^ self.jump(np.array([mark]))[0])
            if (free := np.flatnonzero(table[bucket] == 0)).size:
                table[bucket, free[0]] = mark
                return True
        for at, slot, old in reversed(moved):
            table[at, slot] = old
        return False

    def delete(self, keys: list[bytes]) -> None:
        for mark, first, second in zip(*self.spots(keys)) if keys else ():
            for table, bucket in ((t, b) for t in self.tables for b in (first, second)):
                if (held := np.flatnonzero(table[bucket] == mark)).size:
                    table[bucket, held[0]] = 0
                    break

    def blob(self) -> bytes:
        return self.tables.tobytes()


@dataclass(frozen=True)
class LineIndex:
    """``references``: shard, key, doc_key, each once. ``filters``: shard, filter over its repeated keys."""

    references: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int


def line_references(docs: DataFrame, min_chars: int, shards: int, id_col: str, text_col: str) -> DataFrame:
    """The distinct line keys of each document; rows without an id have none."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picks, keys = [], []
            for i, text in enumerate(batch.column(1)):
                own = {line_key(line, min_chars) for line in text.as_py().encode().split(b"\n")} - {None}
                picks += [i] * len(own)
                keys += own
            shard = np.frombuffer(b"".join(keys), "<u4")[::4] % shards
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.astype(np.int32)), pa.array(keys, pa.binary()), batch.column(0).take(pa.array(picks, pa.int32()))],
                names=["shard", "key", "doc_key"])

    source = (docs.select(F.col(id_col).alias("doc_key"), F.col(text_col).cast("string").alias("text"))
              .where("doc_key is not null and text is not null"))
    kind = source.schema["doc_key"].dataType.simpleString()
    return source.mapInArrow(releasing(refer), f"shard int, key binary, doc_key {kind}")


def line_counts(references: DataFrame, min_docs: int) -> DataFrame:
    """Exact counts of the repeated keys, with the last document that holds each."""
    return (references.groupBy("shard", "key").agg(F.count("*").alias("n_docs"), F.max("doc_key").alias("last_doc"))
            .where(F.col("n_docs") >= min_docs))


def update_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters after keys were added or removed; ``changes`` has shard, key and ``added``, each key once."""

    def update(held: pa.Table, changed: pa.Table) -> pa.Table:
        own = CuckooFilter(held["filter"][0].as_py() if held.num_rows else b"")
        keys, added = changed["key"].to_pylist(), changed["added"].to_pylist()
        own.delete([k for k, new in zip(keys, added) if not new])
        own.insert([k for k, new in zip(keys, added) if new])
        shard = (held if held.num_rows else changed)["shard"][0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int32()), "filter": [own.blob()]})

    return (filters.groupBy("shard").cogroup(changes.select("shard", "key", "added").groupBy("shard"))
            .applyInArrow(update, "shard int, filter binary"))


def build_index(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, shards: int = 64, id_col: str = "doc_id",
                text_col: str = "text") -> LineIndex:
    """Index the lines of ``docs``. Choose ``shards`` so that a shard's repeated keys fit a task."""
    references = line_references(docs, min_chars, shards, id_col, text_col)
    empty = LineIndex(references.limit(0), docs.sparkSession.createDataFrame([], "shard int, filter binary"),
                      min_docs, min_chars, shards)
    return change_index(empty, references.distinct())


def change_index(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index with ``references`` in place of its own; filters follow keys that start or cease to repeat."""
    references = settle(references)
    before = line_counts(index.references, index.min_docs).select("shard", "key", F.lit(-1).alias("change"))
    after = line_counts(references, index.min_docs).select("shard", "key", F.lit(1).alias("change"))
    changes = (before.union(after).groupBy("shard", "key").agg(F.sum("change").alias("change")).where("change != 0")
               .withColumn("added", F.col("change") > 0))
    return LineIndex(references, settle(update_filters(index.filters, changes)), index.min_docs, index.min_chars, index.shards)


def insert_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """Add documents; those already held change nothing."""
    return change_index(index, index.references.union(
        line_references(docs, index.min_chars, index.shards, id_col, text_col)).distinct())


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Take documents out by id (first column), as if they had never been added."""
    gone = doc_ids.select(F.col(doc_ids.columns[0]).alias("doc_key"))
    return change_index(index, index.references.join(gone, "doc_key", "left_anti").select("shard", "key", "doc_key"))


def pass_filters(references: DataFrame, filters: DataFrame) -> DataFrame:
    """References whose key its shard's cuckoo filter finds. Rows stream past one filter at a time."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own = None, None
        for batch in batches:
            at = batch.column(0).to_numpy(zero_copy_only=False)
            blobs = batch.column(2)
            keep = np.zeros(len(at), bool)
            starts = {0, *(np.flatnonzero(np.diff(at)) + 1), *np.flatnonzero(blobs.is_valid().to_numpy(zero_copy_only=False))}
            for start, end in zip(ordered := sorted(starts), [*ordered[1:], len(at)]):
                if start == end:
                    continue
                if blobs[start].is_valid:
                    shard, own, start = at[start], CuckooFilter(blobs[start].as_py()), start + 1
                if start < end and shard == at[start]:
                    keep[start:end] = own.contains(batch.column(3).slice(start, end - start).to_pylist())
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in (batch.column(3), batch.column(4))],
                                             names=["key", "doc_key"])

    kind = references.schema["doc_key"].dataType.simpleString()
    copies = filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), "filter",
                            F.lit(None).cast("binary").alias("key"), F.lit(None).cast(kind).alias("doc_key"))
    rows = references.select("shard", F.pmod(F.xxhash64("doc_key"), F.lit(SPREAD)).cast("int").alias("part"),
                             F.lit(None).cast("binary").alias("filter"), "key", "doc_key")
    return (copies.union(rows).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("filter").isNull())
            .mapInArrow(releasing(look), f"key binary, doc_key {kind}"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop indexed lines that at least ``min_docs`` documents hold, except in the last such document.

    Returns the columns of ``docs`` with the kept lines as text, plus ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names. A null or empty text counts as one empty line and stays as it is. Rows without an id
    keep all lines. Rows with the same id count as one document and lose the same lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    references = line_references(docs, index.min_chars, index.shards, id_col, text_col)
    dropped = (pass_filters(references, index.filters)
               .join(line_counts(index.references, index.min_docs), "key")
               .where(F.col("doc_key") < F.col("last_doc"))
               .groupBy("doc_key").agg(F.collect_set("key").alias("_dropped_keys")))
    joined = docs.join(dropped, docs[id_col] == dropped["doc_key"], "left").drop(dropped["doc_key"])
    place, min_chars = docs.columns.index(text_col), index.min_chars

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, losses = [], [], []
            for text, keys in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                text, keys = text.as_py(), keys.as_py()
                n = (text or "").count("\n") + 1
                if keys:
                    gone = set(keys)
                    kept = [line for line in text.encode().split(b"\n") if line_key(line, min_chars) not in gone]
                    text = b"\n".join(kept).decode()
                    losses.append(n - len(kept))
                else:
                    losses.append(0)
                texts.append(text)
                lines.append(n)
            columns = [*batch.columns[:-1], pa.array(lines, pa.int64()), pa.array(losses, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_lines", "n_dropped"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(releasing(apply), f"{kinds}, n_lines long, n_dropped long")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and the digest of what stays of each document once repeated lines are dropped."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return (drop_repeated_lines(docs, build_index(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")))
