import math

import pytest

from tests.conftest import duck_rows
from viewstat.plans.profiles import CONTRACT_PROFILE_SQL


def _shares(sf001):
    sql = f"""WITH p AS ({CONTRACT_PROFILE_SQL}),
    t AS (SELECT *, "Truyền Hình" + "Phim Truyện" + "Giải Trí" + "Thiếu Nhi" + "Thể Thao" AS total FROM p
          WHERE "Truyền Hình" >= 0 AND "Phim Truyện" >= 0 AND "Giải Trí" >= 0 AND "Thiếu Nhi" >= 0 AND "Thể Thao" >= 0)
    SELECT Contract, "Truyền Hình" / total, "Phim Truyện" / total, "Giải Trí" / total,
           "Thiếu Nhi" / total, "Thể Thao" / total FROM t WHERE total > 0"""
    return duck_rows(sf001, sql)[1]


def test_similar_taste_with_duplicates_and_few_rows(spark):
    from viewstat.operators.neighbours import top_k_cosine

    # made-up vectors: three identical ones, one orthogonal, one in between
    rows = [("a", 1.0, 0.0), ("b", 1.0, 0.0), ("c", 1.0, 0.0), ("d", 0.0, 1.0), ("e", 0.6, 0.8)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    out = {}
    for r in top_k_cosine(df, "k", ["x", "y"], k=3).collect():
        out.setdefault(r.k, []).append((r.rank, r.neighbour))
    assert sorted(out["a"]) == [(1, "b"), (2, "c"), (3, "e")]
    assert sorted(out["d"]) == [(1, "e"), (2, "a"), (3, "b")]
    assert sorted(out["e"]) == [(1, "d"), (2, "a"), (3, "b")]


def test_neighbours_in_a_dense_cluster_match_brute_force(spark):
    import random

    from viewstat.operators.neighbours import top_k_cosine

    rng = random.Random(5)
    rows = []
    # made-up vectors: 300 near-identical ones, some exact repeats, and a sparse spread
    for i in range(300):
        rows.append((f"d{i:03d}", 1.0, 1e-4 * rng.random(), 1e-4 * rng.random(), 0.0, 0.0))
    rows += [(f"r{i:02d}", 1.0, 1e-4, 0.0, 0.0, 0.0) for i in range(8)]
    for i in range(120):
        rows.append((f"s{i:03d}", *[rng.random() for _ in range(5)]))
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, d double, e double")
    got = {}
    for r in top_k_cosine(df, "k", ["a", "b", "c", "d", "e"], k=5, cell_bound=16).collect():
        got.setdefault(r.k, []).append((r.rank, r.neighbour, r.similarity))
    vecs = {r[0]: r[1:] for r in rows}
    norms = {k: math.sqrt(sum(x * x for x in v)) for k, v in vecs.items()}
    for a, va in vecs.items():
        sims = sorted(
            (-(sum(x * y for x, y in zip(va, vb)) / (norms[a] * norms[b])), b) for b, vb in vecs.items() if b != a
        )[:5]
        mine = sorted(got[a])
        assert [m[1] for m in mine] == [b for _, b in sims], a


def test_cells_are_small_where_vectors_are_dense():
    import numpy as np

    from viewstat.operators.neighbours import _cuts

    rng = np.random.default_rng(3)
    # made-up vectors: most in a tiny region, and a third of all values equal
    points = np.concatenate([1e-6 * rng.random((3000, 5)), rng.random((1000, 5))])
    points[rng.random(points.shape) < 0.3] = 0
    nodes, sizes = _cuts(points, 64, 6), []
    todo = [(0, points)]
    while todo:
        at, part = todo.pop()
        axis, cut, left, right = nodes[at]
        if axis < 0:
            sizes.append(len(part))
        else:
            todo += [(left, part[part[:, axis] <= cut]), (right, part[part[:, axis] > cut])]
    assert sum(sizes) == 4000 and min(sizes) >= 6 and max(sizes) <= 64
