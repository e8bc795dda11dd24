import random

import numpy as np

from category_affinity.llm.nearest import search, top_k, whole_vectors


def expected(vectors, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-int(sum(a * b for a, b in zip(x, y, strict=False))), v) for v, y in vectors if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<double>")


def test_same_answers_as_scoring_every_pair(spark):
    rng = random.Random(10)
    centres = [[rng.randrange(-200, 200) for _ in range(8)] for _ in range(6)]
    vectors = [(i, [float(x + rng.randrange(-9, 9)) for x in rng.choice(centres)]) for i in range(700)]
    vectors += [(i, [5.0] * 8) for i in range(700, 1000)] + [(1000, [0.0] * 8), (1001, [1.0, 2.0])]
    rng.shuffle(vectors)
    queries = [v for v in vectors if v[0] % 20 == 0 or v[0] > 990]
    found = top_k(table(spark, vectors), table(spark, queries))
    assert sorted(map(tuple, found.collect())) == expected(vectors, queries, 5)


def test_trees_of_clustered_points_lose_no_score():
    rng = np.random.default_rng(11)
    points = np.repeat(rng.integers(-500, 500, (40, 6)), 100, 0) + rng.integers(-3, 3, (4000, 6)).astype(float)
    scores, ids = search(points, np.arange(4000), points[:50] + 0.0, np.arange(50), 5)
    every = points[:50] @ points.T
    every[np.arange(50), np.arange(50)] = -np.inf
    assert (np.sort(every, axis=1)[:, ::-1][:, :5] == scores).all()


def test_few_rows_and_vectors_without_finite_components(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, vectors.collect())) == [(1, [128.0, -1.0]), (6, [256.0, 256.0])]
    assert sorted(map(tuple, top_k(vectors, vectors).collect())) == [(1, 1, 6, 127 * 256), (6, 1, 1, 127 * 256)]
    assert top_k(vectors.where("vec_id < 0"), vectors).count() == 0
