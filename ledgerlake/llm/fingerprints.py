"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it where the hash has zeros at fixed places. More
zeros are asked for before a chunk has its normal length than after it, which keeps lengths even. Cuts
depend on nearby bytes only, so an edit changes the chunks around it and no others. A fingerprint is the
set of chunk digests with their lengths; containment of one set in another, by length, is their likeness.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import documents

GEAR = np.frombuffer(b"".join(xxhash.xxh3_64_digest(bytes([b])) for b in range(256)), "<u8").astype(np.uint32)
SHORTEST, NORMAL, LONGEST = 24, 64, 512
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF0000000)  # 7 and 4 zeros


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at every byte: each of the last 32 bytes' gear, shifted by its distance."""
    hashes, reach = GEAR[data], 1
    while reach < 32:
        earlier = hashes[:-reach] << np.uint32(reach)
        hashes = hashes.copy()
        hashes[reach:] += earlier
        reach *= 2
    return hashes


def fingerprint(text: str) -> dict[str, int]:
    """Chunk digests and the bytes that each stands for; repeated chunks count once."""
    data = text.encode()
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    loose = np.flatnonzero((hashes & LOOSE) == 0)
    strict = loose[(hashes[loose] & STRICT) == 0].tolist()
    loose = loose.tolist()
    chunks, start, size = {}, 0, len(data)
    while start < size:
        end = min(start + LONGEST, size)
        at = bisect_left(strict, start + SHORTEST - 1)
        if at < len(strict) and strict[at] < start + NORMAL:
            end = strict[at] + 1
        elif (at := bisect_left(loose, start + NORMAL)) < len(loose):
            end = min(end, loose[at] + 1)
        chunks[xxhash.xxh3_64_hexdigest(data[start:end])] = end - start
        start = end
    return chunks


def likeness(a: dict[str, int], b: dict[str, int]) -> float:
    """Bytes of shared chunks, as a share of the smaller fingerprint; empty ones are like each other only."""
    if not a or not b:
        return float(a == b)
    return sum(a[chunk] for chunk in a.keys() & b.keys()) / min(sum(a.values()), sum(b.values()))


def written(chunks: dict[str, int]) -> str:
    return " ".join(f"{chunk}:{size}" for chunk, size in sorted(chunks.items()))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``n_chars`` and ``fingerprint`` of every whole text; a null text counts as empty.

    The fingerprint lists ``digest:length`` of the distinct chunks; an empty text has an empty one. Rows
    are taken one by one, whatever their ids; further columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, texts)), pa.int64()), pa.array([written(fingerprint(t)) for t in texts], pa.string())],
                names=[id_col, "n_chars", "fingerprint"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(read, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_chars long, fingerprint string")


def with_successor(docs: DataFrame) -> DataFrame:
    """Ranges of ``doc_key``, ``text`` by descending id, each followed by the first row after it (``peek``).

    Rows without an id come last, rows with the same id in the order of their texts' hashes. After the last
    row the first one follows.
    """
    ids = docs.select("doc_key")
    wanted = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, else Spark merges ranges of few bytes
    ranges = (ids.where("doc_key is not null").repartitionByRange(wanted, F.desc("doc_key"))
              .groupBy(F.spark_partition_id()).agg(F.max("doc_key").alias("first_doc")))
    firsts = sorted({row["first_doc"] for row in ranges.collect()})  # four per shuffle partition at most
    nulls = int(not ids.where("doc_key is null").isEmpty())
    n = len(firsts) + nulls

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(0 if key is None else nulls + bisect_left(firsts, key), key is None or firsts[bisect_left(firsts, key)] == key)
                   for key in batch.column(0).to_pylist()]
            pick, ranges, peeks = [], [], []
            for i, (at, first) in enumerate(own):
                for place, peek in ((at, False), ((at + 1) % n, True))[:1 + first]:
                    pick.append(i)
                    ranges.append(place)
                    peeks.append(peek)
            pick = pa.array(pick, pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ranges, pa.int32()), pa.array(peeks, pa.bool_()), *(c.take(pick) for c in batch.columns)],
                                             names=["range", "peek", "doc_key", "text"])

    kind = docs.schema["doc_key"].dataType.simpleString()
    return (docs.mapInArrow(locate, f"range int, peek boolean, doc_key {kind}, text string").repartition("range")
            .sortWithinPartitions("range", "peek", F.desc_nulls_last("doc_key"), F.xxhash64("text"), "text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edit, whose last third gives way to the next text's start.

    The next text is that of the next lower id. Returns the id column, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count as empty.
    See ``with_successor`` for rows without an id or with a repeated one. Further columns are ignored.
    """
    fields = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
              ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]

    def row(text: str, own: dict[str, int], following: str, next_own: dict[str, int]) -> tuple:
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        other = fingerprint(edited)
        return (len(text), hashlib.sha256(edited.encode()).hexdigest(), written(own), written(other), likeness(own, other),
                likeness(own, next_own))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # range, id, text and fingerprint of the row that waits for its successor
        for batch in batches:
            keys, rows = [], []
            for place, peek, key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if peek and (last is None or last[0] != place):
                    continue
                own = fingerprint(text)
                if last is not None:
                    keys.append(last[1])
                    rows.append(row(last[2], last[3], text, own))
                last = None if peek else (place, key, text, own)
            columns = list(zip(*rows)) or [[] for _ in fields]
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(2).type), *(pa.array(c, t) for c, (_, t) in zip(columns, fields))],
                                             names=[id_col, *(name for name, _ in fields)])

    source = docs.select(F.col(id_col).alias("doc_key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = source.schema["doc_key"].dataType.simpleString()
    return with_successor(source).mapInArrow(
        compare, f"`{id_col}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against an edit of each and against its neighbour."""
    return compare_with_edits(documents(spark, sf_dir))
