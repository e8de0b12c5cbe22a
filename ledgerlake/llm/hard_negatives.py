"""Hard negatives for contrastive training, scored by exact integer products in float32.

Components become whole numbers, and blocks of anchors are multiplied with blocks of rows modulo a few
small primes. The primes are small enough that no float32 sum loses a digit, and enough of them that
the remainders determine the signed score (Chinese remaindering). The first pass over all rows finds
each anchor's positives; the second picks, per positive, the best rows of other labels whose score lies
in a window below the positive's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.checkpoints import settle

BLOCK = 2048
SLICES = 256  # most parts of the rows that are scored side by side
LARGEST = 2**50  # scores beyond this could not be ranked together with a column number in 64 bits
c = F.col


def usable(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have an id, a label and only finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(c(id_col).isNotNull() & c(label_col).isNotNull() & finite).select(
        c(id_col).cast("long").alias("id"), c(label_col).alias("label"), c(vector_col).cast("array<double>").alias("vector"))


def moduli(width: int, largest: int) -> list[int]:
    """Primes whose centred remainders sum exactly in float32 over ``width`` products and tell scores up to ``largest`` apart."""
    found: list[int] = []
    prime = 2 * math.isqrt((2**24 - 1) // width) + 2
    while math.prod(found) <= 2 * largest + 1:
        prime -= 1
        while any(prime % i == 0 for i in range(2, math.isqrt(prime) + 1)):
            prime -= 1
        if largest > LARGEST or prime < 3:
            raise ValueError(f"scores up to {largest} over {width} components are too large")
        found.append(prime)
    return found


def remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of whole numbers, between ``-prime / 2`` and ``prime / 2``."""
    values = values % prime
    return values - prime * (values > prime // 2)


def products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    total, base = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        found = remainder(left, prime).astype(np.float32) @ remainder(right, prime).astype(np.float32).T
        total += base * remainder((found.astype(np.int64) - total) % prime * pow(base, -1, prime), prime)
        base *= prime
    return total


def in_blocks(points: DataFrame, width: int, scale: int, largest: int) -> DataFrame:
    """Rows of at least ``id`` and ``vector`` in blocks of at most ``BLOCK`` from one partition, ordered by id.

    A block has the ``members`` without their vectors and the ``matrix`` of whole components, in the
    smallest type that holds them. Missing components of shorter vectors are zero.
    """
    kind = next(t for t in (np.int16, np.int32, np.int64) if math.isqrt(largest) < np.iinfo(t).max)
    members = points.drop("vector")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = pa.table(batch.slice(start, BLOCK)).sort_by("id").combine_chunks()
                vectors = part["vector"].chunk(0)
                matrix = np.zeros((len(vectors), width), kind)
                matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = np.floor(scale * vectors.flatten().to_numpy())
                rows = part.drop_columns("vector").to_struct_array().combine_chunks()
                yield pa.record_batch({"members": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                                       "matrix": [np.dtype(kind).str.encode() + matrix.tobytes()]})

    return points.mapInArrow(pack, f"members array<{members.schema.simpleString()}>, matrix binary")


def scored(anchors: DataFrame, rows: DataFrame, slices: int, width: int, primes: list[int],
           select: Callable[[np.ndarray, pa.StructArray, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``select`` takes from every block of anchors against every block of rows.

    It gets, per anchor, the rows in order of score as sorted keys; the anchors; the rows' ids; and where
    labels agree. The rows are dealt to slices, and each block of anchors goes to every slice.
    """
    def matrix(value: bytes) -> np.ndarray:
        return np.frombuffer(value[3:], value[:3].decode()).reshape(-1, width).astype(np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asking, members = batch["asking"][i].values, batch["members"][i].values
                labels = pa.concat_arrays([asking.field("label"), members.field("label")]).dictionary_encode().indices.to_numpy()
                same = labels[:len(asking), None] == labels[len(asking):]
                found = products(matrix(batch["asked"][i].as_py()), matrix(batch["matrix"][i].as_py()), primes)
                yield select(found, asking, members.field("id").to_numpy(), same)

    dealt = rows.withColumn("slice", F.pmod(F.xxhash64("matrix"), F.lit(slices)).cast("int")).repartition(slices, "slice")
    copied = anchors.select(c("members").alias("asking"), c("matrix").alias("asked"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return copied.repartition(slices, "slice").join(dealt, "slice").select("asking", "asked", "members", "matrix").mapInArrow(score, schema)


def in_order(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Per anchor, ascending keys of the rows from the highest score on, ties by column; rows not allowed come last.

    A key is the negated score times the number of columns, plus the column.
    """
    columns = scores.shape[1]
    return np.sort(np.where(allowed, np.arange(columns) - scores * columns, np.iinfo(np.int64).max), axis=1)


def take_positives(n: int) -> Callable[..., pa.RecordBatch]:
    def select(scores: np.ndarray, asking: pa.StructArray, ids: np.ndarray, same: np.ndarray) -> pa.RecordBatch:
        own = asking.field("id").to_numpy()
        keys = in_order(scores, same & (own[:, None] != ids))[:, :n]
        row, place = np.nonzero(keys < np.iinfo(np.int64).max)
        score, column = np.divmod(keys[row, place], len(ids))
        return pa.record_batch({"anchor_id": own[row], "positive_id": ids[column], "positive_score": -score})

    return select


def take_negatives(n: int, least: int, most: int) -> Callable[..., pa.RecordBatch]:
    def select(scores: np.ndarray, asking: pa.StructArray, ids: np.ndarray, same: np.ndarray) -> pa.RecordBatch:
        keys = in_order(scores, ~same)
        row = asking.field("positives").value_parent_indices().to_numpy()
        positives = asking.field("positives").flatten()
        worth = positives.field("positive_score").to_numpy()
        first = np.fromiter((np.searchsorted(keys[i], -top * len(ids)) for i, top in zip(row, most * worth // 100)), np.int64, len(row))
        place = first[:, None] + np.arange(n)
        taken = np.where(place < len(ids), keys[row[:, None], np.minimum(place, len(ids) - 1)], np.iinfo(np.int64).max)
        which, place = np.nonzero((taken < np.iinfo(np.int64).max) & (-100 * (taken // len(ids)) >= least * worth[:, None]))
        score, column = np.divmod(taken[which, place], len(ids))
        return pa.record_batch({
            "anchor_id": asking.field("id").to_numpy()[row[which]], "positive_id": positives.field("positive_id").to_numpy()[which],
            "positive_score": worth[which], "negative_id": ids[column], "negative_score": -score})

    return select


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest usable negatives for each anchor and positive.

    A component x counts as ``floor(scale * x)``, and a score is the whole inner product with the anchor. Rows
    rank by score, ties by id. An anchor's positives are its first ``positives`` other rows of the same label;
    a positive's negatives are the first ``negatives`` rows of other labels that score between ``least`` and
    ``most`` percent of it. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores; a
    positive without such rows has none.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Rows repeated
    under one id are ranked each for itself, but a repeated anchor asks once, with its smallest label and
    vector, and gets none of its own rows. Scores beyond 2**50 are refused.
    """
    rows = usable(vectors, id_col, label_col, vector_col)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(squared).alias("squared")).first()
    width, largest, slices = size["width"] or 1, math.ceil(size["squared"] or 0), min(SLICES, size["n"] // BLOCK + 1)
    primes = moduli(width, largest)
    packed = in_blocks(rows, width, scale, largest)
    anchors = usable(vectors.where(is_anchor), id_col, label_col, vector_col).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    best = scored(in_blocks(anchors, width, scale, largest), packed, slices, width, primes, take_positives(positives),
                  "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(c("positive_score").desc(), "positive_id")
    asked = settle(best.withColumn("rank", F.row_number().over(order)).where(c("rank") <= positives).groupBy(c("anchor_id").alias("id")).agg(
        F.collect_set(F.struct("positive_id", "positive_score")).alias("positives")))

    found = scored(in_blocks(anchors.join(asked, "id"), width, scale, largest), packed, slices, width, primes, take_negatives(negatives, least, most),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(c("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(c("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
