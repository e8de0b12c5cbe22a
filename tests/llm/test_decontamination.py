from __future__ import annotations

import itertools

from ledgerlake.llm import decontamination as D
from tests.llm.odd_rows import corpus, odd_texts, prose


def test_masks_find_any_two_replaced_words():
    for bad in itertools.combinations(range(D.WINDOW), D.REPLACED):
        assert any(all(start + at not in bad for at in mask) for mask in D.MASKS for start in range(D.WINDOW - max(mask)))


def test_leaks_with_replaced_words_are_found_and_clean_texts_stay(spark):
    item = prose(7, 20, 10_000)
    replaced = [*item[:4], "other", *item[5:9], "words", *item[10:]]
    spoiled = [word if i % 4 else f"no{i}" for i, word in enumerate(item)]
    texts = [*odd_texts(), " ".join([*prose(8, 50), *item, *prose(9, 50)]), "? ".join(replaced[:13]).upper(), " ".join(spoiled), " ".join(item[:12])]
    n = len(odd_texts())
    benchmark = spark.createDataFrame([(4, " ".join(item)), (2, " ".join(item)), (5, None), (6, ""), (7, "one")], "item_id long, text string")
    found = {row["doc_id"]: (row["item_id"], row["n_equal"]) for row in D.find_leaks(corpus(spark, texts), benchmark).collect()}
    assert found == {n: (2, 13), n + 1: (2, 11)}
    assert D.find_leaks(corpus(spark, texts), benchmark.limit(0)).count() == 0
    assert D.find_leaks(corpus(spark, texts).limit(0), benchmark).count() == 0


def test_long_text_full_of_passages_needs_little_memory(spark):
    """With a copy of the text per passage it would take gigabytes."""
    item = prose(11, 400, 10_000)
    text = " ".join(item * 40)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = D.find_leaks(corpus(spark, [text]), benchmark).collect()
    assert [(row["doc_id"], row["item_id"], row["n_equal"]) for row in found] == [(0, 1, 13)] and found[0]["n_places"] > 15_000
