"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import near_duplicates as N
from tests.llm.odd_rows import corpus, odd_texts, prose


def components(texts: list[str | None], percent: int, size: int) -> dict[int, tuple[int, int]]:
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for text in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited(words: list[str], edits: int, chance: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = f"new{chance.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5)])
def test_components_equal_all_pairs(spark, percent, size):
    chance = random.Random(5)
    texts = odd_texts()
    for length in (7, 8, 12, 30, 90, 400):
        origin = prose(length, length)
        texts += [edited(origin, chance.randrange(1 + length // 25 + 1), chance) for _ in range(12)]
    found = N.join_similar(corpus(spark, texts), percent, size).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == components(texts, percent, size)


def test_rows_without_id_and_empty_tables(spark):
    found = N.join_similar(corpus(spark, ["a b c", "a b c", "a b c"], last_id=0)).collect()
    assert sorted((row["doc_id"] is None, row["component_id"]) for row in found) == [(False, 0), (False, 0), (True, 0)]
    assert N.join_similar(corpus(spark, ["x"]).limit(0)).count() == 0


def test_similar_sets_share_a_cell():
    chance = np.random.default_rng(3)
    for n in [*range(7, 60), 200, 1000]:
        for _ in range(20):
            own = np.unique(chance.integers(0, 2**63, n).astype(np.uint64))
            gone = int(chance.integers(0, n))
            for other in (own[gone:], np.concatenate([own[gone:], chance.integers(0, 2**63, gone).astype(np.uint64)])):
                other = np.unique(other)
                common = len(np.intersect1d(own, other))
                if 100 * common >= 80 * (len(own) + len(other) - common) and common < max(len(own), len(other)):
                    assert len(np.intersect1d(N.count_cells(own, 80), N.count_cells(other, 80)))


def test_comparisons_connect_a_chain_of_similar_texts():
    texts = [" ".join(map(str, range(i, i + 100))) for i in range(40)]
    nodes = [N.digest(N.shingles(text, 1)) for text in texts]
    table = pa.table({"place": np.zeros(40, np.int64), "node": np.array(nodes), "n_shingles": np.full(40, 100),
                      "point": [b"\x02" * N.GROUPS] * 40, "text": texts})
    pairs = [(nodes.index(a), nodes.index(b)) for a, b in zip(*N.compare(table, 85, 1).to_pydict().values())]
    assert all(abs(a - b) <= 8 for a, b in pairs) and len(pairs) >= 39


def test_counts_tell_long_unrelated_texts_apart_and_never_hide_an_overlap():
    chance = np.random.default_rng(4)
    for percent in (80, 85):
        sets = [np.unique(chance.integers(0, 2**63, n).astype(np.uint64)) for n in (300, 900, 3000, 3300, 12_000, 12_500)]
        sets += [np.concatenate([own[len(own) // 12:], chance.integers(0, 2**63, len(own) // 12).astype(np.uint64)]) for own in sets]
        points = []
        for own in sets:
            groups = N.groups_of(len(own), percent)
            points.append(np.bincount((own % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8).tobytes())
        n = np.array([len(own) for own in sets])
        i, j = (k.ravel() for k in np.meshgrid(range(len(sets)), range(len(sets))))
        most = N.Points(points, n).overlap(i, j)
        common = np.array([len(np.intersect1d(sets[a], sets[b])) for a, b in zip(i, j)])
        assert (most >= common).all()
        long = (n[i] > 2000) & (n[j] > 2000) & (common == 0)
        assert ((100 + percent) * most[long] < percent * (n[i] + n[j])[long]).all()


def test_a_chain_of_links_becomes_a_star():
    order = np.random.default_rng(6).permutation(500)
    links = pa.RecordBatch.from_arrays([pa.array(np.minimum(order[1:], order[:-1])), pa.array(np.maximum(order[1:], order[:-1]))], names=["a", "b"])
    assert sorted(zip(*N.stars(links).to_pydict().values())) == [(0, node) for node in range(1, 500)]
    assert N.stars(links.slice(0, 0)).num_rows == 0
