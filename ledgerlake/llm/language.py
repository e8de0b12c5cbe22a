"""Language identification with one bit-sliced Bloom filter over the n-grams of all languages.

Every slot of the filter holds a bit mask with one bit per language. The masks at an n-gram's slots,
combined by AND, name all languages whose profile holds it, so one lookup serves every language. A
text's hits per language, less those that the filter's fill lets expect by chance, decide.
"""

from __future__ import annotations

import functools
import math
import pickle
import statistics
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shared import WordMemo, documents, held_out, releasing

UNDETERMINED = "und"
LANE = 40  # bits per counter in a packed sum; enough for texts of 10**12 n-grams


def ngrams(word: str, longest: int = 5) -> list[str]:
    """Character n-grams of a word between blanks, without outer marks and digits; [] if no letter stays."""
    word = word.lower()
    if not word.isalpha():
        word = "".join(filter(str.isalpha, word))
    if not word:
        return []
    word = f" {word} "
    return [word[i:i + n] for n in range(2, longest + 1) for i in range(len(word) - n + 1)]


class LanguageFilter:
    """n-gram profiles of several languages in one array of language bit masks."""

    def __init__(self, profiles: dict[str, list[str]], hashes: int = 4, slots_per_ngram: int = 16):
        self.languages, self.hashes = sorted(profiles), hashes
        self.size = 1 << max(10, math.ceil(math.log2(slots_per_ngram * max(map(len, profiles.values()), default=1))))
        self.slots = [0] * self.size
        for bit, language in enumerate(self.languages):
            for ngram in profiles[language]:
                for slot in self.places(ngram):
                    self.slots[slot] |= 1 << bit
        fill = [sum(mask >> bit & 1 for mask in self.slots) / self.size for bit in range(len(self.languages))]
        self.false_rate = [f ** hashes for f in fill]
        self.least_known: dict[str, float] = {}
        self.tallies = WordMemo(self.tally)

    def places(self, ngram: str) -> list[int]:
        found = xxhash.xxh3_64_intdigest(ngram.encode())
        step = found >> 32 | 1
        return [(found + i * step) % self.size for i in range(self.hashes)]

    def lookup(self, ngram: str) -> int:
        """Mask of the languages whose profile holds the n-gram, or seems to."""
        return functools.reduce(int.__and__, (self.slots[slot] for slot in self.places(ngram)))

    def tally(self, ngram: str) -> int:
        """One n-gram, and above it a hit for each language that holds it, as counters of ``LANE`` bits in one number."""
        total, mask = 1, self.lookup(ngram)
        for bit in range(len(self.languages)):
            total += (mask >> bit & 1) << LANE * (bit + 1)
        return total

    def count(self, word: str) -> int:
        """The word's n-grams and hits per language. N-grams recur in ever new words, so their tallies are kept."""
        return sum(map(self.tallies.__getitem__, ngrams(word)))

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "tallies"}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.tallies = WordMemo(self.tally)

    def known_shares(self, total: int) -> list[float]:
        """The share of the n-grams that each language knows, less chance hits; [] without n-grams."""
        lane = (1 << LANE) - 1
        n = total & lane
        return [max(0.0, ((total >> LANE * (bit + 1) & lane) / n - rate) / (1 - rate))
                for bit, rate in enumerate(self.false_rate) if n]

    def set_least_known(self, texts: list[tuple[str, int]]) -> None:
        """Set ``least_known``: the share of a text's n-grams from which on it counts as in that language.

        ``texts`` are languages and counts of texts outside the profiles. The limit lies halfway between what
        a language knows of its own texts and what it knows of others that it would claim if their own profile
        were missing. A language without such texts takes those of all languages.
        """
        own: dict[str, list[float]] = {language: [] for language in self.languages}
        foreign: dict[str, list[float]] = {language: [] for language in self.languages}
        for language, total in texts:
            shares = dict(zip(self.languages, self.known_shares(total)))
            if shares:
                own[language].append(shares.pop(language))
            if shares:
                claimed = max(shares, key=shares.__getitem__)
                foreign[claimed].append(shares[claimed])

        def usual(found: dict[str, list[float]], language: str) -> float:
            return statistics.median(found[language] or sum(found.values(), []) or [0.0])

        self.least_known = {language: (usual(own, language) + usual(foreign, language)) / 2 for language in self.languages}

    def decide(self, total: int) -> tuple[str, float, float]:
        """Language, its share of all languages' corrected hits, and the share of the n-grams that it knows."""
        hits = self.known_shares(total)
        if not hits:
            return UNDETERMINED, 0.0, 0.0
        best = max(range(len(hits)), key=hits.__getitem__)
        return self.languages[best], hits[best] / (sum(hits) or 1), min(1.0, hits[best])


def learn_languages(docs: DataFrame, docs_per_language: int = 400, profile: int = 3000, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang", keep_out: int = 0) -> LanguageFilter:
    """Profile each language by its most frequent n-grams in at most ``docs_per_language`` labelled texts.

    The texts are chosen by a hash of their id. Rows without a text or a language teach nothing. With
    ``keep_out``, every so many-th text of a language stays out of its profile and helps to set ``least_known``.
    """
    chosen = (docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
              .select(F.col(id_col).alias("doc_key"), F.col(lang_col).alias("language"))
              .withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("doc_key"), "doc_key")))
              .where(F.col("place") <= docs_per_language)
              .groupBy("doc_key").agg(F.max(F.col("place") % keep_out == 0 if keep_out else F.lit(False)).alias("kept_out")))
    labelled = docs.select(F.col(id_col).alias("doc_key"), F.col(text_col).alias("text"), F.col(lang_col).alias("language"))
    words: dict[str, Counter] = {}
    kept_out: list[tuple[str, Counter]] = []
    for row in labelled.where("text is not null and language is not null").join(F.broadcast(chosen), "doc_key").toLocalIterator():
        own = words.setdefault(row["language"], Counter())
        if row["kept_out"]:
            kept_out.append((row["language"], Counter(row["text"].split())))
        else:
            own.update(row["text"].split())
    profiles = {}
    for language, counts in words.items():
        found = Counter()
        for word, n in counts.items():
            for ngram in ngrams(word):
                found[ngram] += n
        profiles[language] = sorted(found, key=lambda g: (-found[g], g))[:profile]
    languages = LanguageFilter(profiles)
    if keep_out:
        languages.set_least_known([(language, sum(n * languages.count(word) for word, n in counts.items()))
                                   for language, counts in kept_out])
    return languages


@functools.lru_cache(maxsize=1)
def word_counts(model: bytes) -> tuple[LanguageFilter, WordMemo]:
    languages = pickle.loads(model)
    return languages, WordMemo(languages.count)


def identify_language(docs: DataFrame, languages: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns the id column, ``lang_pred`` (``und`` for a null text or one without a letter), ``score``
    (the language's share of all languages' hits, 0 to 1) and ``known_share`` (the share of the text's
    n-grams in the language's profile). Ties go to the first language by name. Further columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps(languages))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, memo = word_counts(model.value)
        for batch in batches:
            found = []
            for text in batch.column(1):
                memo.trim()
                found.append(own.decide(sum(map(memo.__getitem__, (text.as_py() or "").split()))))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64())],
                names=[id_col, "lang_pred", "score", "known_share"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(releasing(identify), f"`{id_col}` {source.schema[0].dataType.simpleString()}, lang_pred string, "
                                       "score double, known_share double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out fifth."""
    docs = documents(spark, sf_dir)
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, languages).withColumn("held_out", held_out(F.col("doc_id")))
