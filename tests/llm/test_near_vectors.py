"""Near-duplicate vectors against comparing all of them.  All vectors are made up."""

from __future__ import annotations

import numpy as np

from quarry.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<double>, h1 string"


def test_links_equal_all_comparisons(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((150, 48))
    near = np.repeat(centres, 4, 0) + rng.standard_normal((600, 48)) * rng.uniform(0.02, 0.4, (600, 1))
    near *= 10.0 ** rng.integers(-200, 200, (600, 1))
    near[1] = near[0]
    odd = [None, [], [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] * 48]
    rows = [(k, v.tolist(), "") for k, v in enumerate(near)] + [(1000 + k, v, None) for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame([*rows, (None, [1.0], "")], SCHEMA)).collect()}
    assert len(found) == 607 and all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(1000, 1006))

    unit = near / np.abs(near).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(600, dtype=bool)
    links = np.array([found[k].n_links for k in range(600)])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.95 * linked.sum() > 500
    assert found[0].n_links >= 1 and found[1].component_id == found[0].component_id
    for k in range(600):
        least = found[k].component_id
        assert least <= k and found[k].kept == (least == k) and least // 4 == k // 4


def test_tiny_vectors_and_no_vectors(spark):
    tiny = [(1, [1e-170, 2e-170], ""), (2, [1.0, 2.0], ""), (3, [5e-324, 0.0], ""), (4, [1e308, 1e308], "")]
    rows = sorted(map(tuple, near_vectors(spark.createDataFrame(tiny, SCHEMA)).collect()))
    assert rows == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
