"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelgrid.llm import negatives

RANDOM = np.random.default_rng(11)


def plain(rows, positives=5, count=5, least=80):
    unique = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(x * 256) for x in vector])
            unique[key] = min(unique.get(key, row), row)
    out = []
    for anchor, (label, own) in unique.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, own, other)), key, name) for key, (name, other) in unique.items() if key != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(-n, key) for n, key, name in scored if name != label and -least * p <= -100 * n <= -100 * p][:count]
            out += [(anchor, positive, i + 1, key, -p, n) for i, (n, key) in enumerate(near)]
    return sorted(out)


def rows_of(n, size=8):
    """Clustered vectors of which a third are equal, with odd rows among them."""
    centres = RANDOM.normal(size=(6, size))
    vectors = centres[RANDOM.integers(0, 6, n)] + RANDOM.normal(size=(n, size)) * 0.3
    vectors[: n // 3] = vectors[0]
    rows = [(i, int(RANDOM.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows[30] = (30, rows[30][1], [0.0] * size)
    odd = [(None, 1, [1.0] * size), (2000, None, [1.0] * size), (2010, 1, None), (2020, 1, [math.nan] * size), (2030, 1, [None] * size), (2040, 1, [math.inf] * size)]
    return rows + odd + [rows[3], (4, 0, [0.5] * size)]


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_all_comparisons(spark, monkeypatch, small):
    if small:  # several blocks of anchors, rounds, lists and steps of a walk
        for name, value in {"ANCHORS": 15, "MEMBERS": 3, "FIRST_ROUND": 40, "LIST": 64, "STRIDE": 8}.items():
            monkeypatch.setattr(negatives, name, value)
    rows = rows_of(400)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    data = [tuple(x) for x in df.collect()]
    found = negatives.mine(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(data)


def test_walks_end_early():
    """A list is not scored to its end once no further row can count."""
    vectors = np.concatenate([RANDOM.normal(size=(50, 4)) + 40, RANDOM.normal(size=(4000, 4)) - 40]).round()
    anchor = np.full((1, 4), 50.0)
    low, high = np.full((1, 1), -(10**9)), np.full((1, 1), 10**9)
    search = negatives.Search(np.array([-1]), np.array([1]), anchor, negatives.cluster(anchor), True, 5, low, high)

    class Counted(np.ndarray):
        scored = 0

        def __getitem__(self, rows):
            Counted.scored += len(rows)
            return np.asarray(self)[rows]

    ids, labels = np.arange(len(vectors)), np.ones(len(vectors), int)
    units, lengths = negatives.directions(vectors)
    ((_, _, found, _),) = negatives.walk(search, search.clusters[0], ids, labels, units, lengths, vectors.view(Counted))
    assert len(found) == 5 and found.max() < 50 and Counted.scored == negatives.STRIDE


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.mine(df, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0])], df.schema)
    assert negatives.mine(alone, F.lit(True)).count() == 0
