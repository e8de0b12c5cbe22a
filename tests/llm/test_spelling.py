from __future__ import annotations

import random
import re
from collections import Counter

from ledgerlake.llm.spelling import group_variants, words_of
from tests.llm.odd_rows import corpus, odd_texts


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter, by trying every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(texts, least_chars, ratio):
    found = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter("".join(x.lower() if x < "\x80" else x for x in run) for run in found)
    counts = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= 2}
    forms, out = {}, {}
    for w, n in counts.items():
        close = sorted((-counts[v], v) for v in counts if near(w, v))
        forms[w] = close[0][1] if close and -close[0][0] >= ratio * n else None
        out[w] = [forms[w], None, n, len(close), counts[forms[w]] if forms[w] else None]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w][1] = root
    return {(w, *rest) for w, rest in out.items()}


def test_equals_brute_force(spark):
    chance = random.Random(4)
    made_up = [w for _ in range(250) for w in ["".join(chance.choices("abAé", k=chance.randint(2, 6)))] * chance.choice([1, 2, 3, 9, 40])]
    chain = ["aaaab"] * 2 + ["aaaabb"] * 4 + ["aaabbb"] * 400 + ["aaabbbb"] * 1200  # forms that lead to further forms
    texts = [*odd_texts(), " ".join(made_up), " ".join(chain), "×÷ßÿÀÀ ×÷ßÿÀÀ ßÿÀÀ, ßÿÀÀ İıſK"]
    for least_chars, ratio in [(1, 2), (3, 10)]:
        got = group_variants(words_of(corpus(spark, texts, last_id=1), least=least_chars), least_chars, 2, ratio).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(texts, least_chars, ratio)


def test_without_words(spark):
    assert group_variants(words_of(corpus(spark, [None, "", "12 . 3"]))).count() == 0
    assert group_variants(words_of(corpus(spark, ["x"]).limit(0))).count() == 0
