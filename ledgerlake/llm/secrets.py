"""Secrets in text: one keyword automaton over everything, anchored patterns only where it hits.

The automaton finds assignment words, token prefixes and every run of four lower-case hexadecimal
characters. A pattern is tried only at the start of its hit. Issued tokens that carry a checksum
count only if it agrees, so look-alikes are left out.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import digest_spans, documents

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "issued")
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "issued": re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "issued": ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62(number: int) -> str:
    digits = ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = BASE62[digit] + digits
    return digits


def accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "issued":  # the last six characters are the CRC-32 of those before
        return base62(zlib.crc32(match[1].encode())) == match[2]
    return len(match[0]) >= {"access": 18, "hex": 16}[kind]


@functools.cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    for four in itertools.product("0123456789abcdef", repeat=4):
        automaton.add_word("".join(four), ("hex", 4))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by start, then kind; of each kind leftmost and not overlapping."""
    spans, free = [], dict.fromkeys(KINDS, 0)
    folded = text.encode().lower().decode()  # ASCII letters only, so that places stay the same
    hits = sorted((end + 1 - length, kind) for end, (kind, length) in keyword_automaton().iter(folded))
    for start, kind in hits:
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if accepted(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``spans`` (kind, start, end in code points) of the secrets in every whole text.

    Kinds: ``assign`` (a value given to a password-like name), ``access`` (access key ids), ``hex`` (long
    hexadecimal runs), ``issued`` (service tokens with a valid checksum). A null or empty text has none.
    Every row is scanned by itself, whatever its id; further columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=[id_col, "spans"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(scan, f"`{id_col}` {source.schema[0].dataType.simpleString()}, "
                                   "spans array<struct<kind string, start int, end int>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, counted per kind."""
    return digest_spans(find_secrets(documents(spark, sf_dir)), BASE_KINDS)
