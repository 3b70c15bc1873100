"""The best new products: the same as from scoring every product for every buyer."""

import numpy as np
import pytest

from acctlens.operators import matching


@pytest.mark.parametrize("part_items", [200_000, 150])
def test_same_as_scoring_all(spark, monkeypatch, part_items):
    monkeypatch.setattr(matching, "BLOCK", 16)
    monkeypatch.setattr(matching, "PART_ITEMS", part_items)
    rng = np.random.default_rng(3)
    # Whole numbers make exact ties; some buyers and products have no factors at all.
    tastes, traits = rng.integers(0, 4, (60, 3)), rng.integers(0, 9, (400, 3))
    tastes[:3], traits[:5] = 0, 0
    own = [rng.choice(400, size, replace=False).tolist() for size in [398, 400, *range(1, 59)]]
    buyers = spark.createDataFrame(
        [(i, row.tolist(), items) for i, (row, items) in enumerate(zip(tastes * 1.0, own))],
        "id int, features array<float>, own array<int>")
    items = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(traits * 1.0)],
                                  "id int, features array<float>")
    got = {}
    for row in matching.best_new_items(buyers, items, 5).collect():
        got.setdefault(row.buyer, []).append((-row.score, row.item))
    # Few rows leave the search, however many products were compared.
    assert max(map(len, got.values())) <= 5 * -(-400 // part_items)
    scores = tastes @ traits.T
    for i, bought in enumerate(own):
        want = sorted((-scores[i, j], j) for j in set(range(400)) - set(bought))[:5]
        assert sorted(got.get(i, []))[:5] == want
