"""Vector codes and clusters against plain versions that follow their definitions step by step."""

import hashlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from weatherloom.llm import centroids, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, e)), k) for k, e in enumerate(entries))


def moved(points, entries):
    groups = defaultdict(list)
    for p in points:
        groups[nearest(p, entries)[1]].append(p)
    return [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e
            for k, e in enumerate(entries)]


def usable(rows, scale, size):
    return [(i, [int(np.floor(np.float64(np.float32(x)) * scale)) for x in v], label)
            for i, v, label, _ in rows
            if v is not None and len(v) == size and None not in v and np.isfinite(v).all()]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    made = [(k, [float(x) for x in (centres[k % 5] + rng.normal(size=8) / 4).astype("f4")],
             k % 4 or None, "x") for k in range(120)]
    same = [(200 + k, [0.25] * 8, 1, None) for k in range(30)]  # equal vectors tie everywhere
    odd = [(300, None, 1, ""), (301, [], 1, ""), (302, [1.0] * 7 + [None], 1, ""),
           (303, [float("nan")] * 8, 1, ""), (304, [float("inf")] * 8, 2, ""), (305, [1.0] * 9, 2, "")]
    return made + same + odd + [made[7], made[7]]


def test_codes_equal_a_plain_version(spark, rows):
    entries, parts, step = 6, 4, 2
    kept = usable(rows, 1024, 8)
    split = [[v[p * step:(p + 1) * step] for _, v, _ in kept] for p in range(parts)]
    start = sorted((i, v) for i, v, _ in kept)[:entries]
    books = [[v[p * step:(p + 1) * step] for _, v in start] for p in range(parts)]
    for _ in range(3):
        books = [moved(points, book) for points, book in zip(split, books)]
    digest = hashlib.sha256(",".join(
        str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want, by_label = [], defaultdict(int)
    for k, (i, _, label) in enumerate(kept):
        best = [nearest(split[p][k], books[p]) for p in range(parts)]
        error = sum(d for d, _ in best)
        by_label[label] += error
        want.append((i, "".join(f"{e:02x}" for _, e in best), error, label))
    want = sorted((i, c, e, by_label[label], digest) for i, c, e, label in want)
    got = vector_codes.with_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), size=8,
                                  entries=entries, rounds=3)
    assert sorted(map(tuple, got.collect())) == want


def test_clusters_equal_a_plain_version(spark, rows):
    kept = usable(rows, 256, 8)
    start = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v, _ in kept)[:7]
    middle = [v for _, v in start]
    for _ in range(4):
        middle = moved([v for _, v, _ in kept], middle)
    best = [(i, *nearest(v, middle)) for i, v, _ in kept]
    inertia = defaultdict(int)
    for _, d, c in best:
        inertia[c] += d
    want = sorted((i, c, d, inertia[c], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
                  for i, d, c in best)
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=7,
                                    rounds=4, size=8)
    assert sorted(map(tuple, got.collect())) == want


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.with_codes(none).count() == 0
    assert centroids.cluster_vectors(none).count() == 0


def test_a_component_beyond_the_exact_range_is_an_error(spark):
    huge = spark.createDataFrame([(1, [1e30] * 8, 1, "")], SCHEMA)
    with pytest.raises(Exception, match="beyond"):
        vector_codes.with_codes(huge, size=8).count()


def test_large_values_are_compared_exactly(spark):
    far = [(k, [float(400_000 + k % 3)] * 8, 1, "") for k in range(9)]
    got = centroids.cluster_vectors(spark.createDataFrame(far, SCHEMA), clusters=9, rounds=1, size=8)
    assert {row["distance"] for row in got.collect()} == {0}


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2), (4, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    order = np.lexsort(centroids.hilbert_keys(cells, bits).T[::-1])
    steps = np.abs(np.diff(cells[order], axis=0)).sum(axis=1)
    assert (steps == 1).all()
