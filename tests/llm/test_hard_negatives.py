import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfscope.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label string, score string, window int"


def made_up(seed, count=400, size=9):
    """Random vectors with odd rows among them: missing and broken values, ties and repeats."""
    random = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in random.normal(size=size) + (i % 3 == 0)], f"l{i % 3}", "s", 1) for i in range(count)]
    rows += [(1000 + i, rows[6][1], f"l{i % 3}", "s", 1) for i in range(40)] + rows[10:20] + [rows[0]]
    odd = [None, [], [1.0, None] * 4, [math.nan] * size, [math.inf] * size, [1.0, 2.0]]
    return rows + [(2000 + 10 * i, vector, "l1", "s", 1) for i, vector in enumerate(odd)] + [(3000, rows[0][1], None, "s", 1), (None, rows[0][1], "l1", "s", 1)]


def brute_force(rows, positives=5, negatives=10):
    sound = [(i, np.floor(256 * np.array((v + [0.0] * 9)[:9])).astype(int), label) for i, v, label, *_ in rows
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, label in {i: (i, v, k) for i, v, k in sound if i % 10 == 0}.values():
        scored = sorted((-int(own @ v), i, k) for i, v, k in sound if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [hn.BLOCK_BYTES, 1000])
def test_matches_brute_force(spark, block_bytes):
    rows = made_up(1)
    found = hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_tables_without_anchors_give_nothing(spark):
    for rows in ([], made_up(2, 30)):
        assert hn.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 0).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5000), st.integers(0, 1 << 20), st.integers(0, 99))
def test_products_are_exact(dimensions, largest, seed):
    if dimensions * largest ** 2 > 1 << 56:
        with pytest.raises(ValueError):
            hn.ResidueProduct(dimensions, largest)
        return
    product, random = hn.ResidueProduct(dimensions, largest), np.random.default_rng(seed)
    a, b = (random.integers(-largest, largest + 1, (4, dimensions)) for _ in range(2))
    a[0], b[0], b[1] = largest, largest, -largest
    assert (product.scores(product.residues(a), product.residues(b)) == a @ b.T).all()
