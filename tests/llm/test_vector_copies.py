"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tripgrid.llm import vector_copies


def _expected(rows, cosine=vector_copies.COSINE):
    """(n_links, component) per key, from all pairs."""
    usable = [(key, np.array(v, float)) for key, v in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all() and any(v)]
    unit = {key: v / np.abs(v).max() for key, v in usable}
    unit = {key: v / np.linalg.norm(v) for key, v in unit.items()}
    near = {key: [other for other in unit if other != key and unit[key] @ unit[other] >= cosine] for key in unit}
    found = {}
    for key, _ in rows:
        group, edge = {key}, [key]
        while edge:
            edge = [other for member in edge for other in near.get(member, []) if other not in group and not group.add(other)]
        found[key] = (len(near.get(key, [])), min(group))
    return found


@pytest.mark.parametrize("block", [vector_copies.BLOCK, 40])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    rng = np.random.default_rng(4)
    # Chains and clusters of near copies, exact and scaled copies, and rows that take no part.
    centres = rng.normal(size=(40, 6))
    vectors = [list(map(float, centre + rng.normal(size=6) * 0.12)) for centre in centres for _ in range(8)]
    vectors += [vectors[0]] * 30 + [[3 * x for x in vectors[1]], [1e-30 * x for x in vectors[1]], [1e200 * x for x in vectors[1]]]
    vectors += [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0] * 3]
    rows = [(int(key), vector) for key, vector in zip(rng.permutation(1000), vectors)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id int, embedding array<double>, n int")
    got = {row.vec_id: (row.n_links, row.component_id) for row in vector_copies.link_near_vectors(table).collect()}
    assert got == _expected(rows)
    assert vector_copies.link_near_vectors(table.where("vec_id < 0")).count() == 0


def test_one_or_two_vectors(spark):
    table = spark.createDataFrame([(5, [1.0, 0.0]), (4, [1.0, 0.1])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_copies.link_near_vectors(table).collect())) == [(4, 1, 4), (5, 1, 4)]
    assert [tuple(row) for row in vector_copies.link_near_vectors(table.where("vec_id = 5")).collect()] == [(5, 0, 5)]


def test_fitting_many_centroids_takes_little_memory():
    rows = np.random.default_rng(5).normal(size=(20_000, 8))
    tracemalloc.start()
    quantiser = vector_copies.Quantiser.fit(rows, 2000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(quantiser.centroids) == 2000
    # All products at once would take 320 MB.
    assert peak < 60e6


def test_sample_is_bounded_and_spread_over_all_parts(spark, monkeypatch):
    table = spark.range(0, 6000, 1, 12).selectExpr("id", "array(double(id), 1d) AS vector")
    assert len(vector_copies._sample(table)) == 6000
    monkeypatch.setattr(vector_copies, "SAMPLE", 600)
    sample = vector_copies._sample(table)
    assert 450 < len(sample) < 750 and np.allclose(np.linalg.norm(sample, axis=1), 1)
