"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over the histogram of piece lengths, not over documents: best-fit decreasing
takes all pieces of one length in one step, so the driver handles at most one row per length
whatever the corpus size. Each piece then finds its planned slot by its rank among the pieces of
its length. Ranks come from counts per slice of a length, so a length that half the corpus shares
is numbered by many tasks.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shared import WordMemo, documents, releasing
from ledgerlake.operators.checkpoints import settle

PLAIN_WORD = re.compile("[a-zß-öø-ÿ]{1,64}")
JOINED_MARKS = re.compile(r"[.,][^\w \n]|[^\w \n][.,]|_[.,]|[.,]_|'")


class WordTokenizer:
    """Token ids of whole texts from a lower-casing tokenizer that drops white space.

    Such a tokenizer treats every blank-separated word on its own, so a text's ids are its words'
    ids joined, and each distinct word is tokenised once.
    """

    def __init__(self, spec: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_buffer(spec)
        self.plain = Tokenizer.from_buffer(spec)  # the same without steps that leave plain words as they are
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = {i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")}
        self.memo = WordMemo(lambda word: array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes(),
                             limit=800_000)

    def learn(self, words: list[str]) -> None:
        """Tokenise unseen plain words in one call; each ends in its only word-end token."""
        ids = array("I", self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids)
        start = 0
        ends = [at for at, i in enumerate(ids, 1) if i in self.ends]
        for word, end in zip(words, ends, strict=True):
            self.memo[word] = ids[start:end].tobytes()
            start = end

    def words(self, text: str) -> list[str]:
        """Blank-separated words; in Latin text full stops and commas stand alone and case is gone, as
        the tokenizer would see them, so that fewer distinct words remain."""
        if not JOINED_MARKS.search(text):
            try:
                text.encode("latin-1")
                text = text.lower().replace(".", " . ").replace(",", " , ")
            except UnicodeEncodeError:
                pass
        return text.replace("\n", " ").split(" ")

    def ids(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers in this machine's byte order."""
        words = self.words(text)
        self.memo.trim()
        if plain := list(filter(PLAIN_WORD.fullmatch, filterfalse(self.memo.__contains__, set(words)))):
            self.learn(plain)
        return b"".join(map(self.memo.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_tokenizer(spec: bytes) -> WordTokenizer:
    return WordTokenizer(spec)


def cut_pieces(docs: DataFrame, spec: bytes, max_tokens: int, end_id: int, id_col: str, text_col: str,
               with_ids: bool) -> DataFrame:
    """One row per piece of a document's ids: ``[ids.., end_id]`` cut every ``max_tokens`` ids."""
    shared_spec = docs.sparkSession.sparkContext.broadcast(spec)
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    fields += [("ids", pa.list_(pa.int32()))] if with_ids else []
    end, step = array("I", [end_id]).tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared_spec.value)
        for batch in batches:
            picks, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    own = ids[at:at + step]
                    picks.append(i)
                    rows.append((piece, at // 4, len(own) // 4, zlib.crc32(own), *([array("i", own)] if with_ids else [])))
            columns = list(zip(*rows)) or [[] for _ in fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(picks, pa.int32())), *(pa.array(c, t) for c, (_, t) in zip(columns, fields))],
                names=["doc_key", *(name for name, _ in fields)])

    source = docs.select(F.col(id_col).alias("doc_key"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["doc_key"].dataType.simpleString()
    return source.mapInArrow(releasing(cut), f"doc_key {kind}, piece int, start long, length long, ids_crc32 long"
                             + ", ids array<int>" * with_ids)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Returns runs ``(length, first_rank, end_rank, first_sequence, per_sequence, offset)``: the pieces of
    that length with these ranks fill consecutive sequences, ``per_sequence`` in each, from ``offset`` on.
    """
    space = defaultdict(list)  # free tokens -> runs (first sequence, number of sequences)
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank, free = histogram[length], 0, length
        while left:
            while free <= capacity and not space.get(free):
                free += 1
            if free > capacity:
                needed = -(-left // (capacity // length))
                space[capacity].append((opened, needed))
                opened, free = opened + needed, capacity
            first, count = space[free].pop()
            each = min(free // length, left)
            filled = min(count, left // each)
            runs.append((length, rank, rank + filled * each, first, each, capacity - free))
            if rest := free - each * length:
                space[rest].append((first, filled))
            if count > filled:
                space[free].append((first + filled, count - filled))
            rank, left = rank + filled * each, left - filled * each
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False, slices: int = 256) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``max_tokens`` ids as best-fit finds.

    A document is its tokens, then ``end_id``. Only a longer document is cut, every ``max_tokens`` ids.
    Returns one row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; with ``with_ids`` also the ids themselves. Sequences have no gaps.

    A null or empty text is the single id ``end_id``; rows with a null or repeated id are packed like
    any other; an empty table gives no rows. Further columns of ``docs`` are ignored.
    ``tokenizer_path`` is read on the driver.
    """
    with open(tokenizer_path, "rb") as file:
        spec = file.read()
    pieces = settle(cut_pieces(docs, spec, max_tokens, end_id, id_col, text_col, with_ids)
                    .withColumn("row", F.monotonically_increasing_id())
                    .withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int")))
    counts = settle(pieces.groupBy("length", "slice").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        plan_sequences(histogram, max_tokens),
        "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, run_offset long")

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("slice")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = (pieces.withColumn("place", F.row_number().over(Window.partitionBy("length", "slice").orderBy("row")) - 1)
              .join(counts.select("length", "slice", before.alias("before")), ["length", "slice"])
              .withColumn("rank", F.col("place") + F.col("before")))
    within = F.col("rank") - F.col("first_rank")
    return (ranked.join(runs, "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select(F.col("doc_key").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("run_offset") + within % F.col("per_sequence") * F.col("length")).alias("offset"),
                    *(["ids"] if with_ids else [])))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens of the word-end vocabulary."""
    return pack_documents(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
