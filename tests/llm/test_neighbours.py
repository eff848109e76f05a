import numpy as np
from pyspark.sql import functions as F

from cinestat.llm.neighbours import hilbert_keys, nearest


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(4)
    rows = np.concatenate([random.normal(size=(900, 12)), random.normal(size=(600, 12)) * 0.1 + 3, np.ones((300, 12))])
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    data = [(i, v) for i, v in enumerate(rows.tolist())] + [(5000 + 100 * i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 12)]
    vectors = spark.createDataFrame(data, "vec_id long, vector array<double>").repartition(5)
    found = nearest(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(rows), 100):
        scores = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort([np.arange(len(rows)), scores]) if i != q][:10]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert np.allclose([r.score for r in found], [e[3] for e in expected], rtol=1e-12)
    twice = nearest(vectors.union(vectors), F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert twice == found
    few = nearest(vectors.where("vec_id < 4"), F.col("vec_id") == 0)
    assert few.count() == 3
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0
