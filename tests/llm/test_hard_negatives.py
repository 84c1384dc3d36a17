"""Hard negatives against brute force, on rows made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.llm import hard_negatives
from roomsense.llm.hard_negatives import choose_primes, exact_scores, residues

SCHEMA = "vec_id long, label int, v array<long>, rank int"


@pytest.mark.parametrize(("width", "size"), [(1, 3), (64, 256), (64, 10**6), (700, 10**7)])
def test_scores_are_exact(width, size):
    rng = np.random.default_rng(2)
    left, right = rng.integers(-size, size + 1, (20, width)), rng.integers(-size, size + 1, (30, width))
    left[0], right[0], right[1] = size, size, -size
    primes = choose_primes(width, width * size * size)
    assert (exact_scores(residues(left, primes), residues(right, primes), primes) == left @ right.T).all()


def test_scores_beyond_64_bits_are_refused():
    with pytest.raises(ValueError, match="too large"):
        choose_primes(64, 2**62)


def brute_force(rows, anchors):
    out = []
    for a in anchors:
        label, v = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i) for i, (_, w) in rows.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:5]:
            near = [(-s, i) for s, i in scores if rows[i][0] != label and 50 * p <= -100 * s <= 95 * p]
            out += [(a, positive, k, i, p, s) for k, (s, i) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [40, 10_000])
def test_negatives_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", size)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", size // 8)
    rng = random.Random(9)
    # A third of the rows share one label, many scores tie, and label 8 has one row.
    rows = {i: (rng.choice([0, 0, 1, 2, 3, 4]), [rng.randrange(-3, 9) for _ in range(4)]) for i in range(200)}
    rows |= {200: (8, [9, 9, 9, 9]), 210: (1, [0, 0, 0, 0]), 220: (2, [-9, -9, -9, -9])}
    table = [(i, label, v, 7) for i, (label, v) in rows.items()]
    table += [(230, None, [1, 1, 1, 1], 7), (240, 1, None, 7), (None, 1, [1, 1, 1, 1], 7), table[0], (10, 9, [9, 9, 9, 9], 7)]
    got = hard_negatives.mine(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, [i for i in rows if i % 10 == 0])


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, 1, [1, 2], 0), (2, 1, [], 0)], SCHEMA)
    assert hard_negatives.mine(table, F.col("vec_id") > 9).count() == 0
    assert hard_negatives.mine(table, F.col("vec_id") > 0).count() == 0
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") > 0).count() == 0
