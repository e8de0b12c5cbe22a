"""Spelling variants: words that differ by one letter, found through permuterm rotations.

A word marked with a terminator is rotated to every position, and the rotations are sorted. Two words
of one length that differ in one letter have rotations that are equal but for their last letter, and a
word that lacks one letter of another has a rotation that is the other's without its last letter. So
all words that one edit at one place can turn into each other lie under one prefix. A prefix holds at
most one word per letter of the alphabet and the word without that letter, so no group grows with the
corpus, and each member needs no more than the group's size and its two most frequent words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.checkpoints import settle

LETTER = "[A-Za-zÀ-ÿ]"
END = "$"  # sorts before and never occurs among the letters
c = F.col


def words_of(docs: DataFrame, least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters with at least ``least`` of them, A to Z in lower case, with its document's id.

    A null or empty text has no words; a text of any length is read whole.
    """
    def lowered(run: Column) -> Column:
        plain = F.octet_length(run) == F.length(run)
        return F.when(plain, F.lower(run)).otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase))

    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTER}{{{least},}}"), F.lit(0))
    return docs.select(c(id_col).alias("doc_id"), F.explode(F.transform(runs, lowered)).alias("word"))


def count_words(words: DataFrame, least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words of the given length and frequency."""
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(c("n") >= least_count)


def rotations(counts: DataFrame) -> DataFrame:
    """Each word under the prefix of every rotation: once whole, and once without its last letter, ``edited``.

    A letter inside a run of equal ones may be left out at any place of the run with the same result;
    ``again`` marks all places but the first.
    """
    marked, size = F.concat("word", F.lit(END)), F.length("word")
    place = c("place")
    turned = F.concat(F.substring(marked, place + 1, size + 1), F.substring("word", F.lit(1), place))
    placed = counts.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("place"))
    whole = placed.select("word", "n", turned.alias("prefix"), F.lit(False).alias("edited"), F.lit(False).alias("again"))
    cut = placed.where(place > 0).select(
        "word", "n", F.concat(F.substring(marked, place + 1, size + 1), F.substring("word", F.lit(1), place - 1)).alias("prefix"),
        F.lit(True).alias("edited"),
        ((place > 1) & (F.substring("word", place, F.lit(1)) == F.substring("word", place - 1, F.lit(1)))).alias("again"))
    return whole.unionByName(cut)


def neighbours(counts: DataFrame) -> DataFrame:
    """Per word with any near word: ``n_near`` of them, and the most frequent as ``near`` with its count ``near_n``.

    Near words differ by one inserted, deleted or replaced letter; of equally frequent ones the first in
    code-point order is named.
    """
    group = Window.partitionBy("prefix").orderBy(c("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-c("n")).alias("n"), c("word").alias("word"))
    scanned = rotations(counts).select(
        "*", F.count_if("edited").over(group).alias("replaced"), F.count_if(~c("edited")).over(group).alias("shorter"),
        F.count_if(c("edited") & ~c("again")).over(group).alias("longer"),
        F.first(entry).over(group).alias("best"), F.nth_value(entry, 2).over(group).alias("second"))
    others = F.when(c("edited"), c("replaced") - 1 + F.when(c("again"), 0).otherwise(c("shorter"))).otherwise(c("longer"))
    near = F.when(c("best.word") == c("word"), c("second")).otherwise(c("best"))
    return scanned.where("second is not null").groupBy("word").agg(F.sum(others).alias("n_near"), F.min(near).alias("near")).select(
        "word", "n_near", c("near.word").alias("near"), (-c("near.n")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``word``, ``form``: the end of its chain of forms.

    Each pass doubles how far a root reaches, and counts grow along a chain, so it ends after few.
    """
    roots = forms.select("word", c("form").alias("root"))
    while True:
        ahead = roots.select(c("word").alias("root"), c("root").alias("next"))
        further = settle(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), c("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, least_chars: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Spelling variants among all occurrences in ``words.word``.

    Per distinct word of at least ``least_chars`` letters and ``least_count`` occurrences ``n``: ``form``,
    its most frequent near word if that occurs at least ``ratio`` times as often (else null), ``root``, the
    last of the forms that follow from it (the word itself without one), ``n_near`` and ``form_n``. Null
    and shorter words take no part; without words the result is empty.
    """
    counts = settle(count_words(words, least_chars, least_count))
    taken = c("near_n") >= ratio * c("n")
    found = settle(counts.join(neighbours(counts), "word", "left").select(
        "word", F.when(taken, c("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(taken, c("near_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
