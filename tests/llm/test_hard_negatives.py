from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives
from ledgerlake.llm.hard_negatives import mine_negatives, moduli, products


def brute_force(rows, is_anchor, positives=5, negatives=3):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))]
    out = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, other)), j, theirs) for j, theirs, other in rows if j != i)
        for p, pid, _ in [r for r in ranked if r[2] == label][:positives]:
            close = [(-s, j) for s, j, theirs in ranked if theirs != label and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(i, pid, rank, j, -p, s) for rank, (s, j) in enumerate(close[:negatives], 1)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    chance = random.Random(3)
    centres = [[chance.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, chance.randrange(4), [x + chance.gauss(0, 0.3) for x in chance.choice(centres)]) for i in range(300)]
    rows += [(300 + i, i % 2, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0]) for i in range(60)]  # ties
    rows += [(400, None, [1.0] * 6), (410, 1, None), (420, 1, [1.0, None] * 3), (430, 1, [math.nan] * 6), (440, 1, [math.inf] * 6),
             (None, 1, [1.0] * 6), (450, 1, []), (460, 2, [1.0, 1.0]), (470, 9, [1.0] * 6), (480, 1, [-900.5] * 6)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, members string, slice int").repartition(5)
    got = mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    stored = [(r["vec_id"], r["label"], r["embedding"]) for r in vectors.collect()]
    want = brute_force(stored, lambda i: i % 10 == 0)
    assert len(want) > 100 and len(got) == len(want) and set(map(tuple, got)) == want


def test_text_labels_and_repeated_rows(spark):
    rows = [(0, "a", [1.0, 0.0]), (0, "a", [1.0, 0.0]), (1, "a", [1.0, 0.5]), (1, "a", [1.0, 0.5]), (2, "b", [0.75, 0.0])]
    got = mine_negatives(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 49152)]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_negatives(nothing, F.lit(True)).count() == 0


def test_products_are_exact():
    chance = np.random.default_rng(1)
    for width, top in [(1, 2**24), (96, 300), (768, 2**15), (1536, 2**19)]:
        left, right = (chance.integers(-top, top + 1, (n, width)) for n in (7, 9))
        left[0], right[0], right[1] = top, top, -top
        assert np.array_equal(products(left, right, moduli(width, width * top * top)), left @ right.T)
