"""Cover-tree search against a full comparison."""
import numpy as np
import pytest

from enrichflow.llm.cover_tree import cover, search, top_inner_products
from odd_rows import with_clashes


def test_search_equals_a_full_comparison(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(9, 12))
    x = centres[draw.integers(0, 9, 1500)] + draw.normal(size=(1500, 12)) * 0.05
    x[200:260] = x[100]  # ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    odd = [(2000, None), (2050, []), (2100, [1.0, None] + [0.0] * 10), (2150, [float("nan")] * 12), (2200, [float("inf")] * 12), (2250, [0.5, 0.25]), (2251, [1.0, 1.0])]
    df = with_clashes(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = [tuple(r) for r in top_inner_products(df, "vec_id % 50 = 0").orderBy("query_id", "rank").collect()]
    whole = np.floor(256 * x.astype(np.float32).astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == [*expected, (2250, 1, 2251, 128 * 256 + 64 * 256)]


def test_balls_hold_their_vectors_and_prune():
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(size=(300, 3)) * 0.01 + c for c in ([9, 0, 0], [0, 9, 0], [0, 0, 9])]) * 100
    root, order = cover(x)
    balls = [root]
    for ball in balls:
        own = x[order[ball.start:ball.end]]
        assert np.linalg.norm(own - ball.centre, axis=1).max() <= ball.radius + 1e-9
        assert not ball.inner or [ball.start, *(b.end for b in ball.inner)] == [*(b.start for b in ball.inner), ball.end]
        balls += ball.inner
    assert sorted(order) == list(range(900)) and len(root.inner) >= 3
    assert [len(c) for c in search(x[:1], np.array([0]), x[:1], np.array([0]), 5)] == [0, 0, 0]


@pytest.mark.parametrize("condition", ["true", "false"])
def test_no_vectors(spark, condition):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_inner_products(df, condition).collect() == []
