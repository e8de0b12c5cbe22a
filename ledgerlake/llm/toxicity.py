"""Toxicity of documents from their sentences, learned from labels of whole documents.

A toxic document need hold one toxic sentence only, and no label says which. Each sentence gets a
probability; a document is clean if all its sentences are (noisy-or). Fitting that to document labels
teaches the sentence scores, which then also point to the offending sentence.
"""

from __future__ import annotations

import functools
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shared import WordMemo, documents, held_out

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
LETTERS = re.compile(r"[^\W\d_]+")


def stems(word: str, shortest: int = 4) -> set[str]:
    """Letters of a word between blanks, in lower case: the whole, and its beginnings from four letters on."""
    found = set()
    for part in LETTERS.findall(word.lower()):
        found.add(f"{part}.")
        found.update(part[:end] for end in range(shortest, min(len(part), 12) + 1))
    return found


@dataclass
class ToxicityModel:
    """Weights per stem. Only a sentence with a known stem can be toxic; ``leak`` is a document's risk without one."""

    weights: dict[str, float]
    bias: float
    leak: float

    def word(self, word: str) -> float | None:
        found = [self.weights[s] for s in stems(word) if s in self.weights]
        return sum(found) if found else None

    def score(self, text: str, words: WordMemo) -> tuple[float, int | None, int | None, float]:
        """Document score, then place and score of the worst sentence."""
        clean, worst, start, end = 1 - self.leak, 0.0, None, None
        for sentence in SENTENCE.finditer(text):
            found = [w for w in map(words.__getitem__, sentence[0].split()) if w is not None]
            if found:
                own = 1 / (1 + np.exp(-min(max(self.bias + sum(found), -30.0), 30.0)))
                clean *= 1 - own
                if own > worst:
                    worst, start, end = float(own), sentence.start(), sentence.end()
        return float(1 - clean), start, end, worst


def choose_stems(toxic: list[str], clean: list[str], limit: int) -> list[str]:
    """Stems that speak for toxicity: in three toxic documents at least, and most unevenly spread."""
    held = Counter()
    for text in toxic:
        held.update(set().union(*map(stems, set(text.split()))))
    held = {stem: n for stem, n in held.items() if n >= 3}
    other = Counter()
    for text in clean:
        other.update(stem for stem in set().union(*map(stems, set(text.split()))) if stem in held)
    gain = {}
    for stem, n in held.items():
        expected = (n + other[stem]) / (len(toxic) + len(clean))
        if n / len(toxic) > 4 * (other[stem] + 0.5) / (len(clean) + 1):
            gain[stem] = n * np.log(n / (len(toxic) * expected)) + (other[stem] and other[stem] * np.log(other[stem] / (len(clean) * expected)))
    return sorted((s for s in gain if gain[s] > 2), key=lambda s: (-gain[s], s))[:limit]


def fit(texts: list[str], labels: list[int], max_stems: int = 20_000, rounds: int = 400, ridge: float = 0.02,
        stands_for: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit stem weights so that the noisy-or of sentence scores gives the documents' labels.

    ``stands_for`` says how many labelled documents each given clean and each given toxic one stands for, so
    that a sample with another share of toxic documents still gives the scores of the whole. Only the ratio of
    the two counts: the evidence against ``ridge`` stays that of the documents given.
    """
    chosen = choose_stems([t for t, y in zip(texts, labels) if y], [t for t, y in zip(texts, labels) if not y], max_stems) if any(labels) else []
    number = {stem: i for i, stem in enumerate(chosen)}
    memo = WordMemo(lambda word: [number[s] for s in stems(word) if s in number])
    of_document, of_sentence, features = [], [], []
    for i, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            if found := [f for word in sentence.split() for f in memo[word]]:
                of_sentence += [len(of_document)] * len(found)
                features += found
                of_document.append(i)
    of_document, of_sentence, features = (np.array(x, np.int64) for x in (of_document, of_sentence, features))
    y, n = np.array(labels, float), len(texts)
    counted = np.where(y > 0, stands_for[1], stands_for[0])
    counted *= n / (counted.sum() or 1)
    theta = np.concatenate([np.full(len(chosen), 0.5), [-1.0, -4.0]])  # weights, bias, leak
    moment, spread = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, rounds + 1 if chosen else 1):
        sentence = np.bincount(of_sentence, theta[features], len(of_document)) + theta[-2]
        own, leak = 1 / (1 + np.exp(-np.clip(sentence, -30, 30))), 1 / (1 + np.exp(-theta[-1]))
        clean = np.bincount(of_document, np.logaddexp(0, sentence), n) + np.logaddexp(0, theta[-1])  # minus log of P(clean)
        pull = counted * np.where(y > 0, 1 / np.expm1(np.clip(clean, 1e-6, 30)), -1.0)
        by_sentence = own * pull[of_document]
        slope = np.concatenate([np.bincount(features, by_sentence[of_sentence], len(chosen)), [by_sentence.sum(), leak * pull.sum()]])
        slope[:-2] -= ridge * theta[:-2]
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta += 0.05 * (moment / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    return ToxicityModel(dict(zip(chosen, theta.tolist())), float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, docs_per_label: int = 2500, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``docs_per_label`` toxic and as many clean documents, chosen by a hash of their id.

    Each chosen document counts for all those of its label that it stands for, so scores do not shift with the
    size of the corpus. ``labels`` has the documents' id column. Rows without an id, a text or a label teach nothing; a document
    with several labels counts as toxic if one says so.
    """
    marked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("doc_key")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    own = docs.select(F.col(id_col).alias("doc_key"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    labelled = own.select("doc_key").join(marked, "doc_key")
    total = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    chosen = labelled.withColumn("order", F.xxhash64("doc_key")).withColumn("part", F.pmod("order", F.lit(64)))
    for group in (("toxic", "part"), ("toxic",)):  # first within parts, so that no task ranks all documents of a label
        first = Window.partitionBy(*group).orderBy("order", "doc_key")
        chosen = chosen.withColumn("place", F.row_number().over(first)).where(F.col("place") <= docs_per_label)
    chosen = chosen.select("doc_key", "toxic").distinct()
    rows = sorted((row["doc_key"], row["text"], row["toxic"]) for row in own.join(F.broadcast(chosen), "doc_key").toLocalIterator())
    sampled = Counter(toxic for _, _, toxic in rows)
    stands_for = tuple(total[toxic] / sampled[toxic] if sampled[toxic] else 1.0 for toxic in (0, 1))
    return fit([text for _, text, _ in rows], [toxic for _, _, toxic in rows], stands_for=stands_for)


@functools.lru_cache(maxsize=1)
def word_weights(model: bytes) -> tuple[ToxicityModel, WordMemo]:
    own = pickle.loads(model)
    return own, WordMemo(own.word)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text and locate its worst sentence.

    Returns the id column, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on), ``worst_start``, ``worst_end``
    (code points; null if no sentence is suspect) and ``worst_score``. A null or empty text gets the score of
    a text without evidence. Rows are scored one by one, whatever their ids; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model))
    kinds = (pa.float64(), pa.int64(), pa.int64(), pa.float64())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = word_weights(shared.value)
        for batch in batches:
            found = []
            for text in batch.column(1):
                words.trim()
                found.append(own.score(text.as_py() or "", words))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             names=[id_col, "score", "worst_start", "worst_end", "worst_score"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    scored = source.mapInArrow(score, f"`{id_col}` {source.schema[0].dataType.simpleString()}, score double, "
                                      "worst_start long, worst_end long, worst_score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth."""
    docs = documents(spark, sf_dir)
    model = learn_toxicity(docs.where(~held_out(F.col("doc_id"))), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
