import numpy as np
from pyspark.sql import functions as F

from cinestat.llm import hard_negatives


def plain(rows, anchors, positives=5, negatives=3):
    """All pairs, one by one, in Python's own whole numbers."""
    whole = {i: [int(np.floor(float(np.float32(x)) * 256)) for x in v] for i, v, _ in rows}
    label = {i: kind for i, _, kind in rows}
    found = []
    for a in sorted(i for i in whole if anchors(i)):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a)
        for p, positive in [(-s, i) for s, i in scored if label[i] == label[a]][:positives]:
            fits = [(-s, i) for s, i in scored if label[i] != label[a] and 50 * p <= -100 * s <= 95 * p][:negatives]
            found += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>, label int")
    return sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect())


def test_scores_equal_inner_products_of_any_size():
    random = np.random.default_rng(1)
    for most, dims in ((3, 8), (300, 64), (1 << 24, 16)):
        anchors, rows = random.integers(-most, most, (70, dims)), random.integers(-most, most, (50, dims))
        planes = hard_negatives.bit_planes(rows, int(most).bit_length() + 1)
        assert (hard_negatives.inner_products(anchors, planes) == anchors @ rows.T).all()


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random.normal(size=12).astype(np.float32)], i % 3) for i in range(200)]
    rows += [(i, rows[i - 300][1], 1) for i in range(300, 340)]  # equal vectors give equal scores
    expected = plain(rows, lambda i: i % 5 == 0)
    assert len(expected) > 100
    assert mined(spark, rows) == expected
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SLICE", 50)
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2), (3, [0.75, 0.0], 2)]
    odd = [(4, None, 1), (5, [1.0, None], 1), (6, [float("nan"), 1.0], 1), (7, [float("inf"), 1.0], 2), (8, [1.0, 0.0], None),
           (None, [1.0, 0.0], 1), (9, [], 2), (1, [1.0, 0.0], 1), (10, [0.75], 3)]
    expected = [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152), (0, 1, 3, 10, 65536, 49152)]
    assert mined(spark, good + odd) == expected
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []  # no anchor
    assert mined(spark, [(0, [1.0], 1), (2, [1.0], 2)]) == []  # no positive


def test_other_columns_are_ignored(spark):
    rows = spark.createDataFrame([(0, [1.0], 1, "x", 1), (1, [1.0], 1, "y", 2), (2, [0.75], 2, "z", 3)],
                                 "vec_id int, vector array<double>, label int, planes string, block int")
    assert [r.negative_id for r in hard_negatives.mine(rows, F.col("vec_id") == 0).collect()] == [2]
