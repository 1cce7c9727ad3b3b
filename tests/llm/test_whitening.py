"""Whitened vectors against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import whitening


def dense(vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    values, components = values[::-1][:wanted], components[:, ::-1][:, :wanted]
    return centred @ components / np.sqrt(values), values


def whitened(spark, rows: list[tuple], wanted: int) -> list:
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, component string")
    return whitening.whiten(table, "vector", ["vec_id"], wanted).orderBy("vec_id", "component").collect()


def test_whitening_equals_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((300, 40)) * np.linspace(9, 3, 40) * 64) + 1e6
    rows = [(i, [float(x) for x in v], "other") for i, v in enumerate(vectors)]
    found = whitened(spark, rows, 8)
    expected, values = dense(vectors, 8)
    table = np.array([r.whitened for r in found]).reshape(-1, 8)
    signs = np.sign((table * expected).sum(axis=0))
    assert np.abs(table * signs - expected).max() < 1e-8
    assert np.allclose([r.explained for r in found[:8]], values / np.cov(vectors.T, bias=True).trace(), rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_odd_vectors_have_no_rows_and_flat_directions_no_component(spark):
    good = [(1, [1.0, 5.0, 0.0], ""), (2, [2.0, 5.0, 1.0], ""), (3, [4.0, 5.0, 0.0], ""), (3, [4.0, 5.0, 0.0], "")]
    odd = [(4, None, ""), (5, [1.0, None, 2.0], ""), (6, [1.0, float("nan"), 2.0], ""),
           (7, [1.0, float("inf"), 2.0], ""), (8, [1.0], ""), (9, [], "")]
    found = whitened(spark, good + odd, 32)
    assert [(r.vec_id, r.component) for r in found] == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 1), (3, 2), (3, 2)]
    assert whitened(spark, odd[:4], 32) == []
    assert whitened(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], 32) == []
    assert whitened(spark, [], 32) == []


def test_passes_over_few_vectors_take_one_task_each(spark):
    entries = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.pmod(F.hash("id", i), F.lit(100)))
    vectors = spark.range(0, 400, 1, 40).select(entries.alias("vector"))
    context = spark.sparkContext
    context.setJobGroup("whitening-passes", "fit over 40 partitions")
    try:
        assert len(whitening.fit_whitening(vectors, wanted=8).eigenvalues) == 8
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("whitening-passes")
              for stage in tracker.getJobInfo(job).stageIds}
    tasks = [tracker.getStageInfo(stage).numTasks for stage in stages]
    assert len(tasks) > 20
    # Counting the vectors reads all partitions; the passes don't.
    assert sum(n > 1 for n in tasks) <= 3


@pytest.mark.parametrize("values", [
    np.linspace(66, 58, 80),                     # hardly any gap
    10.0 ** -np.arange(80),                      # falls fast
    np.r_[np.full(5, 7.0), np.zeros(75)],        # equal values, then none
])
def test_components_of_difficult_spectra(values):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((80, 80)))[0]
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_components(lambda block: matrix @ block, 80, 12, 8)
    assert np.allclose(found, values[:12], atol=1e-10 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10 * values[0]
