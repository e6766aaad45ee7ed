import hashlib
import math
import random

from tierflow.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, vector string, dots int"


def plain_clusters(rows, k, rounds, width):
    """The same clusters, every distance computed anew in plain Python."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in kept[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in kept]

    for _ in range(rounds):
        at = assign()
        for c in range(len(means)):
            own = [v for (_, v), (_, own) in zip(kept, at) if own == c]
            means[c] = [sum(x) // len(own) for x in zip(*own)] if own else means[c]
    return sorted(((i, c, d) for (i, _), (d, c) in zip(kept, assign())), key=repr), means


def check(spark, rows, k, rounds=5, width=4):
    vectors = spark.createDataFrame([(i, v, "x", "y", "z", 1) for i, v in rows], SCHEMA).repartition(3)
    found, means = centroids.cluster(vectors, k=k, rounds=rounds, width=width)
    want, want_means = plain_clusters(rows, k, rounds, width)
    assert sorted((tuple(r) for r in found.select("vec_id", "cluster", "distance").collect()), key=repr) == want
    assert means.tolist() == want_means


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-64, 64) / 64 + rng.choice([0, 3, -2]) for _ in range(4)]) for i in range(300)]
    check(spark, rows, 7)
    check(spark, rows, 7, rounds=0)


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [1.0] * 3), (4, [1.0, None, 0.0, 0.0]), (5, [float("nan")] * 4), (6, [float("inf")] * 4),
            (7, [0.5] * 4), (7, [0.5] * 4), (7, [-0.5] * 4), (None, [0.25] * 4), (None, [0.25] * 4), (8, [-0.001] * 4)]
    check(spark, rows, 3)
    check(spark, rows, 40)  # more centroids than vectors, some of them equal and so without vectors
    check(spark, rows[:6], 3)


def test_components_too_large_to_add_up_are_left_out(spark):
    rows = spark.createDataFrame([(1, [3e38] * 4), (2, [1.0] * 4)], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in centroids.cluster(rows, width=4)[0].collect()] == [2]
