import numpy as np
from pyspark.sql import functions as F

from adpulse.llm.multi_index import nearest_cells, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(2)
    a, b = rng.random(5), rng.random(4)
    order = nearest_cells(a, b, np.ones(20, int), 20)
    assert order == np.argsort((a[:, None] + b).reshape(-1)).tolist()


def test_recall_and_scores_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2000, 24)).astype(np.float32)
    x[1500:1540] = x[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    df = spark.createDataFrame(rows + [(5000 + 50 * i, v, None) for i, v in enumerate(odd)], SCHEMA)
    got = nearest_neighbours(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 2000, 50):
        found = [r for r in got if r.query_id == q]
        scores = unit @ unit[q]
        best = [i for i in np.lexsort((np.arange(2000), -scores.round(12))) if i != q][:5]
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in found)
        hits += len({r.vec_id for r in found} & set(best))
    assert len(got) == 200 and hits >= 0.9 * 200
    assert [r.vec_id for r in got if r.query_id == 50] == [1500, 1501, 1502, 1503, 1504]


def test_few_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(df, F.col("vec_id") == 0).collect()] == [(0, 1)]


def test_small_tables_give_all_neighbours_asked_for(spark):
    for n in (3, 7):
        df = spark.createDataFrame([(i, [float(i == j) for j in range(8)], "") for i in range(n)], SCHEMA)
        got = nearest_neighbours(df, F.col("vec_id") == 0).collect()
        assert len(got) == len({r.vec_id for r in got}) == min(5, n - 1)
