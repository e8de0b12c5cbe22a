from __future__ import annotations

import os
from collections import defaultdict

from ledgerlake.llm import line_dedup as D
from ledgerlake.llm import packing as P
from ledgerlake.llm import token_counts as C
from tests.llm.odd_rows import corpus, odd_texts, prose

LINE = "This line stands in many of the documents"


def kept(docs, index) -> dict:
    return {row["doc_id"]: (row["text"], row["n_lines"], row["n_dropped"]) for row in D.drop_repeated_lines(docs, index).collect()}


def test_repeated_lines_go_and_come_back(spark):
    texts = [*odd_texts(), f"a\n{LINE}\nb", f"{LINE.upper()} \n{LINE}", f"\t{LINE}", "twice in all, not often enough", "twice in all, not often enough"]
    n, docs = len(odd_texts()), corpus(spark, texts)
    index = D.build_index(docs)
    found = kept(docs, index)
    assert len(found) == len(texts)
    assert found[n] == ("a\nb", 3, 1) and found[n + 1] == ("", 2, 2) and found[n + 2] == (texts[n + 2], 1, 0)
    assert all(found[i] == (texts[i], (texts[i] or "").count("\n") + 1, 0) for i in range(len(texts)) if not n <= i < n + 3)
    fewer = D.delete_documents(index, docs.where(f"doc_id = {n + 2}").select("doc_id"))
    assert kept(docs, fewer)[n] == (texts[n], 3, 0)
    again = D.insert_documents(fewer, docs.where(f"doc_id = {n + 2}"))
    assert kept(docs, again) == found


def test_filters_hold_what_was_inserted_until_deleted():
    keys = [os.urandom(16) for _ in range(30_000)]
    own = D.CuckooFilter()
    own.insert(keys)
    assert own.contains(keys).all()
    own.delete(keys[:15_000])
    assert own.contains(keys[15_000:]).all() and own.contains(keys[:15_000]).mean() < 0.01


def test_packing_keeps_every_id_without_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(), *(" ".join(prose(i, 40 * i)) for i in range(20)), "It's a_b, no.1 ... x.y"]
    documents, places = defaultdict(list), defaultdict(list)
    for row in P.pack_documents(corpus(spark, texts), path, max_tokens=512, with_ids=True).collect():
        documents[row["doc_id"]].append((row["start"], row["ids"]))
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(documents[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    assert P.pack_documents(corpus(spark, ["x"]).limit(0), path).count() == 0


def test_token_counts_equal_a_search_of_all_segmentations(spark):
    pieces = [("▁", -2.0), ("▁a", -1.5), ("a", -1.0), ("b", -1.2), ("ab", -1.9), ("ba", -2.2), ("▁ab", -3.0), ("bb", -2.4)]
    scores, unknown = dict(pieces), min(score for _, score in pieces) - C.UNKNOWN_PENALTY
    counter = C.UnigramCounter(pieces, byte_fallback=True)

    def best(text: str) -> float:
        whole = [0.0]
        for end in range(1, len(text) + 1):
            ways = [whole[start] + scores[text[start:end]] for start in range(end) if text[start:end] in scores]
            whole.append(max([*ways, whole[end - 1] + unknown] if text[end - 1] not in scores else ways))
        return whole[-1]

    for text in ("a", "abba", "ab ab", "a  b", "abcab", "bbbb a", "é"):
        assert abs(counter.count(text)[1] - best("▁" + text.replace(" ", "▁"))) < 1e-9
    rows = C.count_tokens(corpus(spark, odd_texts()), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert len(rows) == len(odd_texts()) and {row["n_tokens"] for row in rows if row["doc_id"] < 2} == {0}
