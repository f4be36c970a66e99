"""Hard negatives equal those of a search that looks at all scores of an anchor at once."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm.hard_negatives import first, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def by_hand(rows, is_anchor, positives=5, negatives=3):
    used = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            used[i] = min(used.get(i, (label, whole)), (label, whole))
    out = []
    for a, (label, vector) in used.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in used.items() if i != a)
            for p, i, _ in [x for x in scored if x[2] == label][:positives]:
                fit = [(n, -s) for s, n, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
                out += [(a, i, rank + 1, n, -p, s) for rank, (n, s) in enumerate(fit[:negatives])]
    return sorted(out)


def made_up(n, dims=4, levels=3, seed=0):
    """Coarse vectors, so that many scores tie."""
    rng = np.random.default_rng(seed)
    return [(k, [float(x) / 4 for x in rng.integers(-1, levels, dims)], int(rng.integers(0, 3)), "clash") for k in range(n)]


@pytest.mark.parametrize("levels", [3, 40])
def test_equals_a_full_search(spark, levels):
    rows = made_up(300, levels=levels)
    got = hard_negatives(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    want = by_hand(rows, lambda i: i % 10 == 0)
    assert want and sorted(map(tuple, got.collect())) == want


def test_odd_rows_take_no_part_or_count_once(spark):
    rows = made_up(40)
    odd = [(100, None, 1, ""), (101, [0.5, None, 0.5, 0.5], 1, ""), (102, [float("nan")] * 4, 1, ""), (103, [float("inf")] * 4, 1, ""),
           (104, [0.5] * 4, None, ""), (None, [0.5] * 4, 1, ""), (105, [], 1, ""), (106, [0.5, 0.5], 1, ""), rows[0], rows[1], rows[1]]
    got = hard_negatives(spark, spark.createDataFrame(rows + odd, SCHEMA), F.lit(True))
    assert sorted(map(tuple, got.collect())) == by_hand(rows + odd, lambda i: True)


def test_no_rows_and_a_single_label(spark):
    assert hard_negatives(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = [(k, [1.0, 1.0], 1, "") for k in range(5)]
    assert hard_negatives(spark, spark.createDataFrame(alone, SCHEMA), F.lit(True)).count() == 0


def test_first_places_break_ties_by_order():
    for top in (2, 1000):
        scores = np.random.default_rng(1).integers(0, top, (50, 200))
        assert (first(scores, 3) == np.argsort(-scores, axis=1, kind="stable")[:, :3]).all()
