"""Hard negatives against a comparison of all pairs. All vectors are made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cdcflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, rank string"


def compared(rows, anchors, low=80, high=100):
    """All answers by scoring every pair. rows: id -> (label, integer vector)."""
    out = set()
    for a in anchors:
        label, x = rows[a]
        scores = {i: sum(p * q for p, q in zip(x, y, strict=False)) for i, (_, y) in rows.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][0] == label][:5]:
            near = [i for i in order if rows[i][0] != label and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:5]
            out |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near, 1)}
    return out


@pytest.mark.parametrize(("block", "scores", "low", "high"), [(8192, 1 << 21, 80, 100), (40, 900, 50, 95)])
def test_equals_all_pairs(spark, monkeypatch, block, scores, low, high):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SCORES", scores)
    r = random.Random(2)
    made = [(i, r.randint(0, 3), [r.choice([-0.5, 0.1, 0.25, 0.7, 1.0]) for _ in range(4)]) for i in range(400)]
    made += [(i, r.randint(0, 3), [1.0, 0.25, 0.0, 0.0]) for i in range(400, 500)]  # many equal vectors
    odd = [(500, None, [1.0] * 4), (505, 1, None), (510, 1, [1.0, None, 1.0, 1.0]), (515, 1, [1.0, math.nan, 0.0, 0.0]), (520, 2, [math.inf, 0.0, 0.0, 0.0]), (None, 1, [1.0] * 4)]
    short = [(525, 1, [1.0]), (530, 2, [])]
    rows = [(*row, 1, "clash") for row in made + odd + short + made[:50]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = [tuple(x) for x in hard_negatives.mined(vectors, F.col("vec_id") % 5 == 0, low=low, high=high).collect()]
    whole = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, label, v in [(i, label, [*spark_floats(v), *[0.0] * (4 - len(v))]) for i, label, v in made + short]}
    assert len(found) == len(set(found))
    assert set(found) == compared(whole, [i for i in whole if i % 5 == 0], low, high)


def spark_floats(values):
    """The values as 32-bit floats hold them."""
    import numpy as np

    return np.array(values, np.float32).tolist()


def test_without_rows_or_anchors(spark):
    one = [(1, 1, [1.0], 0, "")]
    assert hard_negatives.mined(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mined(spark.createDataFrame(one, SCHEMA), F.col("vec_id") == 2).count() == 0
    assert hard_negatives.mined(spark.createDataFrame(one, SCHEMA), F.col("vec_id") == 1).count() == 0
