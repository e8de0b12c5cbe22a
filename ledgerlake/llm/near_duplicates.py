"""Exact Jaccard join on word shingles with vectors of shingle counts.

Shingles are hashed into groups, and a document becomes the point of its counts per group. Points are
found through cells: the groups fall into more blocks than two similar documents can differ in, so
such documents agree on every count of at least one block, and share its cell. Inside a cell the summed
minima of two points bound the overlap of their documents. What survives is compared shingle by shingle.
Larger sets are counted in more groups: in a fixed number, the counts of all long texts look alike.

Documents with equal shingle sets are one node throughout. Points and sets are compared in blocks of
bounded size, and a comparison is left out where both sides are already connected, so large groups of
copies cost neither a row per pair nor a task that holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shared import WordMemo, connected_components, documents, releasing
from ledgerlake.operators.checkpoints import settle

GROUPS, MOST_GROUPS = 64, 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xD6E8FEB86659FD93)
WORDS = WordMemo(xxhash.xxh3_64_intdigest)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * FOLD
    return (values ^ values >> np.uint64(29)) * MIX


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, a text without words none."""
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    WORDS.trim()
    own = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    found = own[:len(own) - size + 1].copy()
    for i in range(1, size):
        found = found * MIX + own[i:len(own) - size + 1 + i]
    return np.unique(mixed(found))


def digest(found: np.ndarray) -> np.int64:
    return np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)


def size_classes(n: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Classes (number, differences, blocks) in which a set of ``n`` meets similar sets of another content.

    A pair meets in the class of its larger set; ``differences`` bounds the pair's symmetric difference.
    """
    number, low = 0, percent // (100 - percent) + 1  # no smaller set can differ and still be similar
    while 100 * n >= percent * low:
        high = low + low // 2 + 1
        if n < high:
            differences = 2 * (high - 1) * (100 - percent) // (100 + percent)
            yield number, differences, differences + differences // 8 + 1
        number, low = number + 1, high


def count_cells(found: np.ndarray, percent: int) -> np.ndarray:
    """Cell of each block of groups, from the counts of all its groups.

    Blocks without shingles are left out if enough others remain to hold one without a difference.
    """
    cells = []
    for number, differences, blocks in size_classes(len(found), percent):
        block = (found >> np.uint64(33)).astype(np.int64) % blocks
        sums = np.zeros(blocks, np.uint64)
        np.add.at(sums, block, mixed(found & np.uint64(0xFFFFFFFF)))  # one random weight per group
        keys = mixed(sums + mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(number << 40)))
        filled = np.bincount(block, minlength=blocks) > 0
        cells.append(keys[filled] if filled.sum() > differences else keys)
    return np.concatenate(cells) if cells else np.zeros(0, np.uint64)


def groups_of(n: int, percent: int) -> int:
    """Groups in which a set of ``n`` is counted, a power of two.

    Counts of unrelated sets with a mean of ``m`` per group overlap in about 1 - 0.56 / sqrt(m) of their sum.
    The mean is kept at half of what would bring that up to the overlap of similar sets.
    """
    mean = (100 + percent) ** 2 / (6 * (100 - percent) ** 2)
    return min(max(GROUPS, 1 << int(n / mean).bit_length()), MOST_GROUPS)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: ``doc_key``, ``n_shingles``, ``node`` (digest of the set) and ``point`` (its count vector)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, points = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                nodes.append(digest(found))
                groups = groups_of(len(found), percent)
                points.append(np.minimum(np.bincount((found % np.uint64(groups)).astype(np.int64), minlength=groups), 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(points, pa.binary())],
                names=["doc_key", "n_shingles", "node", "point"])

    kind = docs.schema["doc_key"].dataType.simpleString()
    return docs.mapInArrow(releasing(sign), f"doc_key {kind}, n_shingles long, node long, point binary")


def all_cells(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``cell`` and ``node`` of every text; a set that the same task has just met gives no rows again."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        cells, nodes, waiting = [], [], 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells).view(np.int64)), pa.array(np.concatenate(nodes))], names=["cell", "node"])

        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py(), size)
                node = digest(found)
                if len(found) and node not in seen:
                    cells.append(count_cells(found, percent))
                    nodes.append(np.full(len(cells[-1]), node))
                    waiting += len(cells[-1])
                if waiting > 100_000:
                    yield rows()
                    cells, nodes, waiting = [], [], 0
                seen = set() if len(seen) > 200_000 else seen
                seen.add(node)
        if waiting:
            yield rows()

    return docs.select("text").mapInArrow(releasing(place), "cell long, node long")


def shared_cells(cells: DataFrame) -> DataFrame:
    """``cell`` and ``node`` of the cells that several nodes share; rows stream past in cell order."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, node, open_row = None, None, False  # last row, and whether it still waits for company
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, nodes = (batch.column(i).to_numpy() for i in (0, 1))
            if cell is not None:
                cells, nodes = np.insert(cells, 0, cell), np.insert(nodes, 0, node)
            fresh = np.ones(len(cells), bool)
            fresh[1:] = (cells[1:] != cells[:-1]) | (nodes[1:] != nodes[:-1])
            emitted = cell is not None and not open_row
            cells, nodes = cells[fresh], nodes[fresh]
            same = cells[1:] == cells[:-1]
            shared = np.zeros(len(cells), bool)
            shared[1:] |= same
            shared[:-1] |= same
            cell, node, open_row = cells[-1], nodes[-1], not shared[-1] and not (len(cells) == 1 and emitted)
            shared[0] &= not emitted
            yield pa.RecordBatch.from_arrays([pa.array(cells[shared]), pa.array(nodes[shared])], names=["cell", "node"])

    return cells.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(releasing(keep), "cell long, node long")


def connecting_pairs(members: DataFrame, group: str, block: int, percent: int, nodes: DataFrame, texts: DataFrame | None = None, size: int = 0) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) that connect all similar members of each group, directly or through others.

    ``members`` has ``group`` and ``node``, and ``nodes`` the ``n_shingles`` and ``point`` of each node and, if
    ``texts`` are to be compared, their ``doc_key``; else the points' bound decides. A group larger than
    ``block`` is compared block by block, each two blocks in a place of their own.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy(group)) / block)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (members.select(group, "node").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
             .select("*", other.alias("other"))
             .withColumn("place", F.struct(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
             .select("node", F.xxhash64(group, "place").alias("place")).join(nodes, "node"))
    columns = ["place", "node", "n_shingles", "point"]
    if texts is not None:
        dealt, columns = dealt.join(texts, "doc_key"), [*columns, "text"]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            places = table["place"].to_numpy()
            last = int(np.searchsorted(places == places[-1], True)) if len(places) else 0
            rest = table.slice(last)
            if last:
                yield stars(compare(table.slice(0, last), percent, size))
        if rest is not None and rest.num_rows:
            yield stars(compare(rest, percent, size))

    return (dealt.select(columns).repartition("place").sortWithinPartitions("place", "n_shingles")
            .mapInArrow(releasing(connect), "a long, b long").distinct())


class Points:
    """Count vectors of rows; two of them meet in the groups of the coarser one."""

    def __init__(self, points: list[bytes], n: np.ndarray):
        self.groups = np.fromiter(map(len, points), np.int64, len(points))
        own = {int(groups): np.flatnonzero(self.groups == groups) for groups in np.unique(self.groups)}
        counts = {groups: np.frombuffer(b"".join([points[i] for i in rows]), np.uint8).reshape(-1, groups) for groups, rows in own.items()}
        self.beyond = np.zeros(len(points), np.int64)  # counts above a point's range
        self.levels = {}
        for groups, rows in own.items():
            self.beyond[rows] = np.maximum(n[rows] - counts[groups].sum(1, dtype=np.int64), 0)
            finer = [g for g in own if g >= groups]
            row_at = np.zeros(len(points), np.int64)
            row_at[np.concatenate([own[g] for g in finer])] = np.arange(sum(len(own[g]) for g in finer))
            self.levels[groups] = row_at, np.concatenate([counts[g].reshape(-1, g // groups, groups).sum(1, dtype=np.uint16) for g in finer])

    def overlap(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The most shingles that rows ``i`` and ``j`` can have in common."""
        shared = self.beyond[i] + self.beyond[j]
        groups = np.minimum(self.groups[i], self.groups[j])
        for level, (row_at, counts) in self.levels.items():
            of_level = np.flatnonzero(groups == level)
            for some in np.array_split(of_level, len(of_level) * level // 4_000_000 + 1):
                shared[some] += np.minimum(counts[row_at[i[some]]], counts[row_at[j[some]]]).sum(1, dtype=np.int64)
        return shared


def compare(table: pa.Table, percent: int, size: int = 0) -> pa.RecordBatch:
    """Connecting pairs among rows of the same place, each row against the next, the one after it and so on.

    The rows of a place come in order of ``n_shingles``. With a shingle ``size``, pairs within the bound are
    compared by their texts.
    """
    table = table.combine_chunks()
    place, node, n = (table[c].to_numpy() for c in ("place", "node", "n_shingles"))
    points = Points(table["point"].to_pylist(), n)
    sets: dict[int, np.ndarray] = {}

    def own(i: int) -> np.ndarray:
        if i not in sets:
            found = shingles(table["text"][i].as_py(), size)
            sets[i] = found if digest(found) == node[i] else found[:0]  # else another text under the same id
        return sets[i]

    root = np.arange(len(place))
    ends = np.searchsorted(place, place, "right")
    left, pairs, step = root, [], 1
    while True:
        left = left[left + step < ends[left]]
        left = left[100 * n[left] >= percent * n[left + step]]  # else all further ones are too large as well
        if not len(left):
            break
        for i in np.array_split(left, len(left) // 50_000 + 1):
            i = i[root[i] != root[i + step]]
            j = i + step
            fits = (100 + percent) * points.overlap(i, j) >= percent * (n[i] + n[j])
            i, j = i[fits], j[fits]
            if size and len(i):
                fits = np.fromiter((similar(own(int(x)), own(int(y)), percent) for x, y in zip(i, j)), bool, len(i))
                i, j = i[fits], j[fits]
            if len(i):
                pairs.append((node[i], node[j]))
                root = merged(root, i, j)
        step += 1
    a, b = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def stars(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Pairs that tie each node to the smallest one of its component; long chains would take many more rounds to follow."""
    nodes, at = np.unique(np.concatenate([pairs["a"].to_numpy(), pairs["b"].to_numpy()]), return_inverse=True)
    root = merged(np.arange(len(nodes)), at[:pairs.num_rows], at[pairs.num_rows:])
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[root[tied]]), pa.array(nodes[tied])], names=["a", "b"])


def merged(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Roots after connecting rows ``i`` and ``j``; the smallest row of a component is its root."""
    while True:
        a, b = root[i], root[j]
        if np.array_equal(a, b):
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of hashes reach the similarity; an empty one reaches none."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def join_similar(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` and ``component_id``, the smallest
    id that links reach from it. Words lie between ASCII blanks and ignore ASCII case; a text with fewer
    than ``shingle_words`` words is one shingle. A null, empty or blank text has none and links with
    nothing. Equal texts link, rows with a repeated id are compared each by its own text, and a
    component whose ids are all null has a null ``component_id``. Further columns are ignored. Sets are told
    apart by 64-bit hashes.
    """
    if not 50 < percent < 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select(F.col(id_col).alias("doc_key"), F.col(text_col).cast("string").alias("text"))
    signed = settle(signatures(docs, shingle_words, percent))
    nodes = (signed.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_key").alias("doc_key"), F.first("n_shingles").alias("n_shingles"), F.first("point").alias("point")))
    close = settle(connecting_pairs(shared_cells(all_cells(docs, shingle_words, percent)), "cell", 2048, percent, nodes))
    families = connected_components(close).withColumnRenamed("root", "family")
    links = settle(connecting_pairs(families, "family", 2048, percent, nodes, docs, shingle_words))
    rows = signed.select("doc_key", "n_shingles", "node").join(connected_components(links), "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    firsts = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_key").alias("first_doc"))
    return (rows.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root"))).join(firsts, "root", "left")
            .select(F.col("doc_key").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("first_doc")).otherwise(F.col("doc_key")).alias("component_id")))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share at least 85 in 100 of their four-word shingles."""
    return join_similar(documents(spark, sf_dir), percent=85, shingle_words=4)
