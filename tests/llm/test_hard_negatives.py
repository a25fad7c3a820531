"""Hard negatives against a plain search, on small vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from wattmesh.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score string"


def _rows():
    rnd = random.Random(4)
    centres = [[rnd.uniform(-1, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [x + rnd.gauss(0, 0.4) for x in centres[i % 3]], rnd.choice([i % 3, i % 3, 0, 2])) for i in range(300)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(60)]  # ties
    rows += [(2000, None, 1), (2010, [0.1] * 6, None), (2020, [0.5, None, 0.5, 0.5, 0.5, 0.5], 1), (2030, [float("nan")] * 6, 1),
             (2040, [float("inf")] * 6, 0), (None, [0.5] * 6, 1), (2050, [], 1), (2060, [0.9, 0.9], 2), (2070, [0.3] * 6, 77)]
    return [(i, v, label, "clash", "clash") for i, v, label in rows]


def _plain(rows, positives, negatives, share):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, v, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable)
        like = [(cost, i) for cost, i, other in scored if other == label and i != anchor][:positives]
        for limit, positive in like:
            near = [(cost, i) for cost, i, other in scored if other != label and share * -limit <= -100 * cost <= -100 * limit]
            found += [(anchor, positive, rank, i, -limit, -cost) for rank, (cost, i) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize(("blocks", "k"), [((1 << 20, 1 << 22), 5), ((200, 90), 5), ((200, 1000), 2)])
def test_equals_a_plain_search(spark, monkeypatch, blocks, k):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    monkeypatch.setattr(hard_negatives, "SCORES", 1000)
    # Vectors are stored as floats: read them back, so that both sides round the same numbers.
    vectors = spark.createDataFrame(_rows(), SCHEMA)
    rows = [tuple(r) for r in vectors.collect()]
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, k, k)
    expected = _plain(rows, k, k, 80)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_large_components_stay_exact(spark):
    vectors = spark.createDataFrame([(0, [1e6, 1.0], 1), (1, [1e6, 2.0], 1), (2, [1e6, 1.5], 2)], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    base = (10**6 * 256) ** 2
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, base + 256 * 512, base + 256 * 384)]


def test_empty_table_and_no_anchor(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame(_rows(), SCHEMA), F.lit(False)).count() == 0
