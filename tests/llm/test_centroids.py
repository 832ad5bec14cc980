import random

import numpy as np

from tallyframe.llm import centroids
from tallyframe.llm.centroids import cluster, reassign


def plain(vectors, places, rounds):
    """K-means by measuring every distance in every round."""
    places = [list(p) for p in places]

    def nearest(v):
        found = [sum((a - b) ** 2 for a, b in zip(v, p)) for p in places]
        return found.index(min(found)), min(found)

    for _ in range(rounds):
        of = [nearest(v)[0] for v in vectors]
        for c in range(len(places)):
            own = [v for v, k in zip(vectors, of) if k == c]
            if own:
                places[c] = [sum(x) // len(own) for x in zip(*own)]
    return [nearest(v) for v in vectors], places


def grouped(rng, n, width=5):
    """Made-up vectors around a few middles, with ties and copies."""
    middles = [[rng.randint(-40, 40) for _ in range(width)] for _ in range(4)]
    found = [[m + rng.randint(-9, 9) for m in rng.choice(middles)] for _ in range(n)]
    return found + found[: n // 10] + [[0] * width] * 3


def test_same_result_as_measuring_everything(spark):
    rng = random.Random(12)
    for rounds in (0, 1, 8):
        vectors = grouped(rng, 200)
        start = [*vectors[:5], vectors[0], [9999] * 5]  # equal centroids, and one without vectors
        table = spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "id long, vector array<int>, cluster int")
        found, places = cluster(table, start, rounds)
        expected, expected_places = plain(vectors, start, rounds)
        assert [(r.cluster, r.distance) for r in sorted(found.collect())] == expected and places == expected_places


def test_old_distances_settle_most_vectors():
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-50, 50, (500, 8)) + 1000 * i for i in range(4)])
    places = vectors[[0, 500, 1000, 1500]][None]
    kept = np.zeros(2000, np.int64), np.full(2000, -1), np.zeros((2000, 4))
    assert reassign(vectors, *kept, places) == 2000
    for step in range(1, 5):
        places = np.concatenate([places, places[-1:] + (-1) ** step * 300])  # there and back: the total move stays small
        assert reassign(vectors, *kept, places) == 0
        found = np.stack([centroids.squared_distances(vectors, c) for c in places[-1]], 1)
        assert (kept[0] == found.argmin(1)).all()


def test_empty_table(spark):
    found, places = cluster(spark.createDataFrame([], "id long, vector array<long>"), [[1, 2], [3, 4]], 3)
    assert found.collect() == [] and places == [[1, 2], [3, 4]]
