"""Vector codes against a direct computation in whole numbers."""

import hashlib
from math import floor, inf, nan

import numpy as np
import pytest

from pagewise.llm.vector_codes import NearestEntry, compressed_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, parts=8, entries=16, rounds=6):
    """The codes by comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and abs(x) < inf for x in r[1])), key=lambda r: r[0])
    vectors = [[floor(4096 * float(np.float32(x))) for x in r[1]] for r in rows]
    width = len(vectors[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(point, book):
        return min((sum((x - y) ** 2 for x, y in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            drawn = {}
            for point in cut[p]:
                drawn.setdefault(nearest(point, books[p])[1], []).append(point)
            books[p] = [
                [sum(xs) // len(xs) for xs in zip(*drawn[i])] if i in drawn else entry for i, entry in enumerate(books[p])
            ]
    found = {}
    for i, (vec_id, _, label) in enumerate(rows):
        best = [nearest(cut[p][i], books[p]) for p in range(parts)]
        found[vec_id] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {
        v: (code, error, sum(e for _, e, l in found.values() if l == label), digest)
        for v, (code, error, label) in found.items()
    }


def result(df):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in df.collect()}


def test_codes_equal_direct_computation(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=16)], int(rng.integers(3)) if i % 7 else None) for i in range(300, 0, -1)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(20)]  # repeated vectors
    rows += [(-1, None, 1), (-2, [nan] * 16, 1), (-3, [inf] + [0.0] * 15, 1), (-4, [None] + [0.0] * 15, 1), (-5, [], 1)]
    assert result(compressed_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_few_equal_and_odd_vectors(spark):
    rows = [(i, [1.0] * 8, None) for i in range(3)]
    assert result(compressed_vectors(spark.createDataFrame(rows, SCHEMA))) == expected(rows)
    left_out = [(7, [0.5] * 16, 1), (8, [1e30] * 8, 1)]
    extra = spark.createDataFrame(rows + left_out, SCHEMA).selectExpr("*", "1 as v", "'x' as code", "2 as error")
    assert result(compressed_vectors(extra)) == expected(rows)
    assert compressed_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compressed_vectors(spark.createDataFrame([(1, [1.0] * 9, 1)], SCHEMA))


def test_nearest_entry_takes_the_first_of_equally_near():
    rng = np.random.default_rng(3)
    entries = rng.integers(-4, 5, size=(40, 3))
    points = rng.integers(-6, 7, size=(2000, 3))
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    nearest, distance = NearestEntry(entries)(points)
    assert (nearest == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
