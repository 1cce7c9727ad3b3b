"""Scaling, splits, correlations and gradient-descent logistic regression."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from oracle import check_against_sql

from skein.operators import learning as ops
from skein.plans import health as plans

CASES = [
    (plans.standardize_features, plans.STANDARDIZE_FEATURES_SQL),
    (plans.correlation_matrix, plans.CORRELATION_MATRIX_SQL),
    (plans.select_features, plans.SELECT_FEATURES_SQL),
    (plans.health_csv_summary, plans.HEALTH_CSV_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def _design(data_dir, features):
    df = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/health_records.parquet')").df()
    df = df.dropna(subset=plans.COLUMNS)
    x = df[plans.HEALTH_FEATURES].to_numpy(float)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1.0), 0.0)
    idx = [plans.HEALTH_FEATURES.index(f) for f in features]
    a = np.hstack([np.ones((len(z), 1)), z[:, idx]])
    return df, a, df[plans.HEALTH_LABEL].to_numpy(float)


def _exact_descent(a, y, alpha, tol, max_iter=100_000):
    theta = np.zeros(a.shape[1])
    for step in range(1, max_iter + 1):
        change = alpha * a.T @ (1 / (1 + np.exp(-(a @ theta))) - y) / len(a)
        theta = theta - change
        if np.linalg.norm(change) < tol:
            return theta, step
    return theta, max_iter


@pytest.mark.parametrize("which", ["sf_small", "sf_medium"])
def test_fit_follows_exact_descent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, a, y = _design(data_dir, plans.HEALTH_FEATURES)
    expected, steps = _exact_descent(a, y, plans.ALPHA, plans.TOL)
    model = plans.fitted_model(spark, data_dir)
    assert model.steps == steps
    assert np.abs(model.coefficients - expected).max() < 1e-7
    assert model.passes < steps / 20


def test_predictions_and_accuracy(spark, sf_small):
    df, a, y = _design(sf_small, plans.HEALTH_FEATURES)
    theta, _ = _exact_descent(a, y, plans.ALPHA, plans.TOL)
    prob = 1 / (1 + np.exp(-(a @ theta)))
    expected = dict(zip(df["record_id"], prob))
    rows = plans.predict_logistic(spark, sf_small).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r.probability == pytest.approx(expected[r.record_id], abs=1e-7)
        if abs(r.probability - 0.5) > 1e-3:
            assert r.prediction == int(r.probability > 0.5)
    acc = plans.logistic_accuracy(spark, sf_small).first()["accuracy"]
    assert acc == pytest.approx(np.mean((prob > 0.5) == y))


def test_one_step_example(spark):
    df = spark.createDataFrame([(1, 1.0, 0), (2, 3.0, 1)], "id bigint, x double, y int")
    scaled = ops.standardize(df, ["x"])
    assert sorted(r.x for r in scaled.collect()) == [-1.0, 1.0]
    model = ops.fit_logistic(scaled, ["x"], "y", alpha=1.0, tol=0.0, max_iter=1)
    assert model.coefficients.tolist() == pytest.approx([0.0, 0.5])
    pred = ops.predict_logistic(model, scaled.unionByName(
        spark.createDataFrame([(3, 0.0, 0)], "id bigint, x double, y int")))
    at_zero = pred.filter("id = 3").first()
    assert at_zero.probability == 0.5 and at_zero.prediction == 0


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 2.0)], "id bigint, c double, v double")
    rows = ops.standardize(df, ["c", "v"]).collect()
    assert [r.c for r in rows] == [0.0, 0.0]
    corr = {(r.a, r.b): r.r for r in ops.correlation_matrix(df, ["c", "v"]).collect()}
    assert corr[("c", "v")] is None and corr[("v", "v")] == pytest.approx(1.0)


def test_random_split_laws(spark, sf_medium):
    rows = plans.records(spark, sf_medium).select("record_id")
    first = {tuple(r) for r in ops.random_split(rows, "record_id", 0.3, 0).collect()}
    again = {tuple(r) for r in ops.random_split(rows.repartition(11), "record_id", 0.3, 0).collect()}
    assert first == again
    n = len(first)
    assert sum(1 for _, s in first if s == "test") == math.ceil(0.3 * n)


def test_compare_feature_sets(spark, sf_small):
    out = {r.feature_set: r for r in plans.compare_feature_sets(spark, sf_small).collect()}
    assert set(out) == {"all", "reduced"}
    assert out["all"].n_features == 8 and out["reduced"].n_features == 6
    total = out["all"].train_rows + out["all"].test_rows
    assert out["all"].test_rows == math.ceil(0.3 * total)
    split = {r.record_id: r.split for r in plans.random_holdout_split(spark, sf_small).collect()}
    kept = [r.feature for r in plans.select_features(spark, sf_small).collect() if r.kept]
    for name, feats in (("all", plans.HEALTH_FEATURES),
                        ("reduced", [f for f in plans.HEALTH_FEATURES if f in kept])):
        df, a, y = _design(sf_small, feats)
        is_train = np.array([split[i] == "train" for i in df["record_id"]])
        theta, _ = _exact_descent(a[is_train], y[is_train], plans.ALPHA, plans.COMPARE_TOL)
        prob = 1 / (1 + np.exp(-(a[~is_train] @ theta)))
        assert out[name].accuracy == pytest.approx(np.mean((prob > 0.5) == y[~is_train]))


def test_moments_do_not_depend_on_slicing(monkeypatch):
    rng = np.random.default_rng(4)
    a = np.hstack([np.ones((1000, 1)), rng.normal(size=(1000, 3))])
    y = (rng.random(1000) > 0.5).astype(float)
    theta = rng.normal(size=4) * 0.1
    whole = ops._moments_of_block(a, y, theta)
    monkeypatch.setattr(ops, "MOMENT_SLICE_ROWS", 37)
    assert np.allclose(ops._moments_of_block(a, y, theta), whole, rtol=1e-12, atol=1e-9)


def test_second_order_model_follows_exact_descent(spark, sf_small, monkeypatch):
    monkeypatch.setattr(ops, "MAX_MOMENT_CELLS", 1000)
    assert ops.model_order(len(plans.HEALTH_FEATURES) + 1) == 2
    _, a, y = _design(sf_small, plans.HEALTH_FEATURES)
    expected, steps = _exact_descent(a, y, plans.ALPHA, plans.TOL)
    model = plans.fitted_model(spark, sf_small)
    assert model.steps == steps
    assert np.abs(model.coefficients - expected).max() < 1e-7


def test_first_order_model_follows_exact_descent(spark, monkeypatch):
    monkeypatch.setattr(ops, "MAX_MOMENT_CELLS", 10)
    assert ops.model_order(3) == 1
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2))
    y = (x @ np.array([1.5, -2.0]) + rng.normal(size=300) > 0).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)],
                               "x1 double, x2 double, y int")
    expected, steps = _exact_descent(np.hstack([np.ones((300, 1)), x]), y, 0.1, 1e-3)
    model = ops.fit_logistic(df, ["x1", "x2"], "y", alpha=0.1, tol=1e-3)
    assert model.steps == steps
    assert np.abs(model.coefficients - expected).max() < 1e-7
