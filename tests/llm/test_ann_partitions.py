"""Learned partitions: balance, recall and exact distances against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from acctlens.llm import ann_partitions

SCHEMA = "vec_id long, embedding array<float>, score string"
SMALL = ann_partitions.Fit(sample=600, partitions=8, epochs=40, held_out=100)


def clustered(n, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((8, 12)) * 4
    return (centres[rng.integers(0, 8, n)] + rng.standard_normal((n, 12))).astype(np.float32)


def brute(vectors, query, k):
    """vectors: id -> list of values."""
    away = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)
    return away[:k]


def test_partitions_are_balanced_and_follow_clusters():
    vectors = clustered(800)
    graph = ann_partitions.neighbour_graph(vectors, 8)
    label = ann_partitions.balanced_partitions(graph, 8)
    assert np.bincount(label).min() == np.bincount(label).max() == 100
    assert (label[graph] == label[:, None]).mean() > 0.6
    assert ann_partitions.learn_index(vectors, SMALL).probes <= 4


def test_search_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ann_partitions, "CELL_ROWS", 90)
    table = {i: v.tolist() for i, v in enumerate(clustered(900))}
    for i in range(900, 1100):  # one vector shared by many rows
        table[i] = table[7]
    rows = [(i, v, "own") for i, v in table.items()]
    odd = [(2000, None, ""), (2010, [0.0] * 12, ""), (2020, [1.0], ""), (None, table[1], ""),
           (2030, [float("nan")] * 12, ""), (2040, [None] * 12, ""), rows[3], rows[10]]
    vectors = spark.createDataFrame([*rows, *odd], SCHEMA)
    got = ann_partitions.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, fit=SMALL)
    found = {}
    for row in got.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(found[row.query_id])
    assert sorted(found) == [i for i in table if i % 10 == 0]
    hits = 0
    for query, near in found.items():
        assert near == sorted(near) and len(near) == 10
        for score, other in near:
            assert math.isclose(score, math.dist(table[query], table[other]), abs_tol=1e-12)
        hits += len({i for _, i in near} & {i for _, i in brute(table, query, 10)})
    assert hits / (10 * len(found)) >= 0.9


def test_every_query_gets_its_neighbours_from_small_clusters(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 6)) * 100
    rows = [(i, (centres[i % 60] + rng.standard_normal(6)).tolist(), "") for i in range(240)]
    fit = ann_partitions.Fit(sample=120, partitions=16, epochs=30, held_out=30, recall=0.3)
    # A repeated id is one neighbour, wherever its vectors are filed.
    repeated = [(7, centres[i].tolist(), "") for i in range(20)]
    vectors = spark.createDataFrame(rows + repeated, SCHEMA)
    found = (ann_partitions.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0, fit=fit)
             .groupBy("query_id").count().collect())
    assert sorted(tuple(row) for row in found) == [(i, 10) for i in range(0, 240, 10)]


def test_few_rows(spark):
    def search(rows):
        vectors = spark.createDataFrame(rows, SCHEMA)
        return ann_partitions.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0).collect()

    assert search([]) == search([(0, [1.0, 2.0], "")]) == []
    three = search([(0, [1.0, 2.0], ""), (1, [1.0, 3.0], ""), (3, [1.0, 1.0], "")])
    assert [(r.query_id, r.vec_id, r.score) for r in sorted(three, key=lambda r: r.rank)] == [
        (0, 1, 1.0), (0, 3, 1.0)]
