from __future__ import annotations

import hashlib

from ledgerlake.llm import fingerprints as P
from tests.llm.odd_rows import corpus, odd_texts, prose


def test_edits_follow_the_next_lower_id(spark):
    texts = odd_texts() + [" ".join(prose(i, 300)) for i in range(40)]
    rows = {row["doc_id"]: row for row in P.compare_with_edits(corpus(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["fingerprint"] == P.written(P.fingerprint(text))
        assert rows[i]["near_next"] == P.likeness(P.fingerprint(text), P.fingerprint(following))
    assert all(rows[i]["near_edited"] > 0.4 for i in range(len(odd_texts()) + 1, len(texts)))
    assert P.compare_with_edits(corpus(spark, ["x"]).limit(0)).count() == 0


def test_one_row_and_rows_without_id(spark):
    assert P.compare_with_edits(corpus(spark, ["abc"])).first()["near_next"] == 1.0
    assert P.compare_with_edits(corpus(spark, ["abc", "def", "ghi"], last_id=0)).count() == 3


def test_an_insertion_changes_nearby_chunks_only():
    text = " ".join(prose(3, 3000))
    assert P.likeness(P.fingerprint(text), P.fingerprint(text[:5000] + "inserted" + text[5000:])) > 0.97
    assert P.likeness(P.fingerprint(text), P.fingerprint(" ".join(prose(4, 3000)))) < 0.05
