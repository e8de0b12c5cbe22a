"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces in a word; dynamic programming over their ends
carries only the best score and its number of pieces. Pieces hold blanks at their start only, so the
best segmentation of a text is that of its words, and each distinct word is scored once.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import WordMemo, documents

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
UNIT = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")


class UnigramCounter:
    """Best score and piece count of texts under ``(piece, score)`` pairs.

    Ties go as in unigram tokenizers: ends are settled from left to right, starts are tried from left to
    right too, and a later one wins only if strictly better. A character that no piece covers scores the
    worst piece's score less ten; it counts as its UTF-8 bytes with ``byte_fallback``, and otherwise a run
    of such characters counts as one piece.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if BLANK in piece.lstrip(BLANK):
                raise ValueError(f"piece {piece!r} holds a blank after its start")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.memo = WordMemo(self.best)

    def best(self, word: str) -> tuple[int, float]:
        """Piece count and score of the best segmentation of one word."""
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, found in self.automaton.iter(word):
            ends[end].append(found)
        scores, counts, unknown = [0.0], [0], [False]
        for end, char in enumerate(word):
            best, start, own = None, end, False
            for length, score in sorted(ends[end], reverse=True):
                if best is None or scores[end + 1 - length] + score > best:
                    best, start = scores[end + 1 - length] + score, end + 1 - length
            if all(length > 1 for length, _ in ends[end]) and (best is None or scores[end] + self.unknown > best):
                best, start, own = scores[end] + self.unknown, end, True
            if not own:
                pieces = 1
            elif self.byte_fallback:
                pieces = len(char.encode())
            else:
                pieces = 0 if unknown[end] else 1
            scores.append(best)
            counts.append(counts[start] + pieces)
            unknown.append(own)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        self.memo.trim()
        found = list(map(self.memo.__getitem__, UNIT.findall(BLANK + text.replace(" ", BLANK))))
        return sum(n for n, _ in found), sum(score for _, score in found)


def read_pieces(model: bytes) -> tuple[list[tuple[str, float]], bool]:
    """Ordinary pieces with their scores, and whether unknown characters fall back to bytes."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(own.vocab_size())
    plain = [i for i in ids if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
    return [(own.id_to_piece(i), own.get_score(i)) for i in plain], any(map(own.is_byte, ids))


@functools.lru_cache(maxsize=1)
def unigram_counter(model: bytes) -> UnigramCounter:
    return UnigramCounter(*read_pieces(model))


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text under the pieces of a sentencepiece file, read as a unigram vocabulary.

    Returns the id column, ``n_tokens`` and ``log_score`` (of the best segmentation). A null or empty text
    has no tokens and score 0. Each row is counted by itself, whatever its id; further columns are ignored.
    The vocabulary must leave texts as they are but for blanks (no normalisation rules).
    """
    with open(vocabulary_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(model.value)
        for batch in batches:
            columns = list(zip(*(counter.count(text.as_py() or "") for text in batch.column(1)))) or [[], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64())],
                names=[id_col, "n_tokens", "log_score"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(count, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_tokens long, log_score double")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document under the 32,000 pieces of the public byte-fallback vocabulary.

    The pieces belong to a BPE tokenizer but are read as a unigram vocabulary, so these are not that tokenizer's
    own counts: over 400 documents, 433,675 tokens against its 384,449, with another count for 399 of them.
    """
    return count_tokens(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
