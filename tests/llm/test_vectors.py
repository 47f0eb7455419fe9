"""The vector operators on small made-up vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staytrace.llm import vector_clusters, vector_codes, vector_search
from staytrace.llm.vectors import integer_vectors, products

SCHEMA = "vec_id long, embedding array<float>, values string, cluster string"
SIZE = 8


def whole(rows, size=None):
    """What is left of the rows as whole numbers."""
    kept = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(np.int64)) for i, v, *_ in rows
            if v is not None and None not in v and np.isfinite(v).all()]
    return [(i, v) for i, v in kept if size is None or len(v) == size]


@pytest.fixture(scope="module")
def rows():
    """Groups of vectors with ties, a very common one, repeated rows, and rows that take no part."""
    rng = np.random.default_rng(4)
    near = rng.normal(size=(5, SIZE))
    some = [(i, (near[i % 5] + rng.normal(size=SIZE) / 3).tolist()) for i in range(400)]
    common = [(i, [0.5, -0.5] * (SIZE // 2)) for i in range(400, 600)]
    odd = [(700, None), (701, [1.0, None] * (SIZE // 2)), (702, [float("nan")] * SIZE), (703, [float("inf")] + [0.0] * (SIZE - 1)),
           (800, [0.25, 0.5, 1.0]), (801, []), (300, some[300][1]), (7, some[7][1]), (-100, some[8][1])]
    return [(i, v, "clash", None) for i, v in some + common + odd]


def test_whole_numbers_round_down_and_odd_vectors_are_left_out(spark, rows):
    got = sorted((r.vec_id, r["values"]) for r in integer_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == sorted((i, v.tolist()) for i, v in whole(rows))


def test_products_are_exact_or_refused():
    big = np.array([[2**24 + 1, 1]])
    assert products(big, np.array([[3, 1]])).astype(np.int64).tolist() == [[3 * (2**24 + 1) + 1]]
    with pytest.raises(OverflowError):
        products(big, big * 64)


@pytest.mark.parametrize("settings", [{}, {"at_once": 3, "bins": 5}], ids=["usual", "many sets and rounds"])
def test_best_matches_equal_brute_force(spark, rows, settings):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA)).repartition(5)
    want = set()
    for q, v in whole(rows):
        if q % 100 == 0:
            scores = sorted((-int(np.dot(v[:len(w)], w[:len(v)])), i) for i, w in whole(rows) if i != q)
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    got = vector_search.best_matches(vectors, vectors.where("vec_id % 100 = 0"), **settings).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_vectors_are_all_matches(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [5]), (2, [5]), (None, [9])], "vec_id long, values array<long>")
    assert [tuple(r) for r in vector_search.best_matches(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 5), (0, 2, 2, 5)]
    assert vector_search.best_matches(vectors, vectors.limit(0)).count() == 0
    assert vector_search.best_matches(vectors.limit(0), vectors).count() == 0


def distances(points, centroids):
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


@pytest.mark.parametrize("k", [1, 8])
def test_clusters_equal_plain_k_means(spark, rows, k):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), components=SIZE).repartition(4)
    kept = whole(rows, SIZE)
    points = np.array([v for _, v in kept])
    start = vector_clusters.first_by_hash(vectors, k)
    want = start
    for _ in range(10):
        nearest = distances(points, want).argmin(axis=1)
        want = np.array([points[nearest == i].sum(axis=0) // (nearest == i).sum() if (nearest == i).any() else c for i, c in enumerate(want)])
    last = distances(points, want)
    found, centroids = vector_clusters.cluster_vectors(vectors, start)
    assert centroids.tolist() == want.tolist()
    assert sorted(map(tuple, found.collect())) == sorted(zip([i for i, _ in kept], last.argmin(axis=1).tolist(), last.min(axis=1).tolist()))


def test_approach_bounds_every_point_of_the_sphere():
    rng = np.random.default_rng(2)
    smaller = 0
    for _ in range(300):
        centre, old, new = rng.normal(size=(3, 5)) * rng.uniform(0.1, 5, size=(3, 1))
        radius = rng.uniform(0, 3)
        bound = vector_clusters.approach(centre, radius, old, new)
        points = rng.normal(size=(2000, 5))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None] * rng.uniform(0, 1, size=(2000, 1)) ** 0.1
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        assert nearer.max() <= bound + 1e-9
        smaller += bound < 0.9 * np.linalg.norm(new - old)
    assert smaller > 100


def test_equal_centroids_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [4, 4]) for i in range(20)], "vec_id long, values array<long>")
    found, centroids = vector_clusters.cluster_vectors(same, vector_clusters.first_by_hash(same, 3))
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and centroids.tolist() == [[4, 4]] * 3
    none = same.limit(0)
    assert vector_clusters.cluster_vectors(none, vector_clusters.first_by_hash(none))[0].count() == 0


@pytest.mark.parametrize("entries", [1, 40, 256])
def test_nearest_entries_equal_a_full_scan(entries):
    rng = np.random.default_rng(entries)
    parts, book = rng.integers(-9, 9, (1500, 4)), rng.integers(-9, 9, (entries, 4))
    index, distance = vector_codes.nearest_entries(parts, book)
    full = distances(parts, book)
    assert (index == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_codes_equal_brute_force_and_decode(spark, rows):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA), F.lit("kept").alias("label"), components=SIZE).repartition(4)
    kept = sorted(whole(rows, SIZE), key=lambda r: (r[0], r[1].tolist()))
    points = np.array([v for _, v in kept])
    parts = np.split(points, 4, axis=1)
    want = [p[:256] for p in parts]
    for _ in range(4):
        nearest = [distances(p, b).argmin(axis=1) for p, b in zip(parts, want)]
        want = [np.array([p[n == i].sum(axis=0) // (n == i).sum() if (n == i).any() else e for i, e in enumerate(b)])
                for p, b, n in zip(parts, want, nearest)]
    books = vector_codes.learn_codebooks(vectors, SIZE)
    assert books.tolist() == np.array(want).tolist()
    found = sorted(vector_codes.encode_vectors(vectors, books).collect(), key=lambda r: r.vec_id)
    codes = np.array([list(r.code) for r in found])
    assert [r.vec_id for r in found] == [i for i, _ in kept] and {r.label for r in found} == {"kept"}
    assert [r.error for r in found] == np.square(vector_codes.decode_vectors(codes, books) - points).sum(axis=1).tolist()
    assert [r.error for r in found] == sum(distances(p, b).min(axis=1) for p, b in zip(parts, want)).tolist()


def test_codes_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, values array<long>")
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none, SIZE)).count() == 0
