"""Tabular learning: scaling, splits, correlations, logistic regression.

Rows stay in Spark.  Only aggregates reach the driver: column means and
deviations, correlation sums, and the fixed-size moment tensors that drive
gradient descent (their size depends on the number of features, never on
the number of rows).

Full-batch gradient descent with a small step needs thousands of steps, and
each step needs a sum over every row.  Running one distributed job per step
would make the job count, not the data, the cost.  Instead each pass over
the data gathers, around the current coefficients theta0, the moment
tensors of a third-order Taylor model of the gradient,

    grad(theta0 + d) ~= (1/m) sum_i a_i (s_i + s'_i (a_i.d) + s''_i (a_i.d)^2 / 2
                                          + s'''_i (a_i.d)^3 / 6 - y_i),

with s = sigmoid(a_i . theta0).  The Spark driver then takes the exact update rule
on that model for a segment of steps (``segment`` at first, doubling up to
``max_segment`` while the model stays far more accurate than needed) and
starts the next pass at the point reached.  Every pass also yields the exact gradient at its centre,
which is compared with what the previous model predicted there: when the
two differ by more than ``model_tolerance`` the segment is retaken from its
start with half the length.  A stop is only accepted after the exact
gradient at the last point confirms it.  The coefficients therefore follow
exact gradient descent to within the model tolerance,
with one pass per segment instead of one per step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.blocks import matrix_blocks
from skein.operators.relational import among_first


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null in ``cols`` (zeros are values, not missing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


@dataclass
class Scaler:
    """Per-column mean and population deviation."""

    means: dict[str, float]
    sds: dict[str, float]

    def column(self, name: str) -> Column:
        sd = self.sds[name]
        if not sd or sd == 0.0:
            return F.lit(0.0)
        return (F.col(name).cast("double") - F.lit(self.means[name])) / F.lit(sd)


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Means and population deviations of ``cols`` in one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return Scaler({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


def standardize(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                scaler: Scaler | None = None) -> DataFrame:
    """Replace each column by ``(x - mean) / sd``; a constant column becomes 0.

    The statistics come from ``fit_on`` (default: ``df`` itself) unless a
    fitted ``scaler`` is given.
    """
    scaler = scaler or fit_scaler(fit_on if fit_on is not None else df, cols)
    return df.withColumns({c: scaler.column(c) for c in cols})


def random_split(df: DataFrame, key: str, test_size: float = 0.3, seed: int = 0,
                 split_col: str = "split") -> DataFrame:
    """Seeded split with exactly ceil(test_size * n) test rows.

    Rows are ordered by a 64-bit hash of (seed, key), ties by key, and the
    first ceil(test_size * n) are test.  The result depends only on the keys
    and the seed, never on partitioning.
    """
    n = df.count()
    n_test = math.ceil(test_size * n)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    is_test = among_first(hashed, ["_h", key], n_test)
    return hashed.withColumn(split_col, F.when(is_test, F.lit("test"))
                                         .otherwise(F.lit("train"))).drop("_h")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of ``cols``: ``(a, b, r)``, both orders.

    One aggregation computes every pair; r is null when either column is
    constant.  The single result row is unpivoted inside Spark.
    """
    cols = list(cols)
    aggs, names = [], {}
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"r_{i}_{cols.index(b)}"
            names[(a, b)] = names[(b, a)] = name
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs.append(F.try_divide(F.covar_pop(xa, xb),
                                     F.stddev_pop(xa) * F.stddev_pop(xb)).alias(name))
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{a}', '{b}', {names[(a, b)]}" for a in cols for b in cols)
    return one.selectExpr(f"stack({len(cols) ** 2}, {pairs}) AS (a, b, r)")


def select_features(corr: DataFrame, features: Sequence[str], label: str,
                    drop: int | Sequence[str] = 2) -> DataFrame:
    """``(feature, r, kept)``: drop the features least correlated with the label.

    With a count, the ``drop`` features of smallest absolute r are dropped,
    ties to the alphabetically first name and a null r counting as smallest;
    with a list, those names are dropped.
    """
    with_label = corr.filter((F.col("b") == F.lit(label)) & F.col("a").isin(list(features)))
    rows = with_label.select(F.col("a").alias("feature"), "r")
    if isinstance(drop, int):
        # One row per feature: a handful of rows, so one ordered window is fine.
        order = Window.orderBy(F.abs("r").asc_nulls_first(), F.col("feature").asc())
        return rows.withColumn("kept", F.row_number().over(order) > F.lit(drop))
    return rows.withColumn("kept", ~F.col("feature").isin(list(drop)))


# -- logistic regression --------------------------------------------------

@dataclass
class LogisticModel:
    """Intercept first, then one coefficient per feature, in ``features`` order."""

    features: list[str]
    coefficients: np.ndarray
    steps: int
    passes: int

    def terms(self) -> list[tuple[str, float]]:
        names = ["intercept"] + list(self.features)
        return list(zip(names, (float(c) for c in self.coefficients)))


def _sigmoid_derivatives(s: np.ndarray):
    """First three derivatives of the logistic function, from its value."""
    d1 = s * (1.0 - s)
    d2 = d1 * (1.0 - 2.0 * s)
    d3 = d1 * (1.0 - 6.0 * s + 6.0 * s * s)
    return d1, d2, d3


# Rows per slice when computing moments, which bounds the size of the
# per-row outer products held at once (rows x p^2 doubles).
MOMENT_SLICE_ROWS = 16_384
# Largest moment tensor gathered per pass; the model order drops below three
# when p^(order + 1) would exceed it.
MAX_MOMENT_CELLS = 2_000_000


def model_order(p: int) -> int:
    """Taylor order used for ``p`` coefficients: 3 if its tensors stay small, else lower."""
    for order in (3, 2):
        if p ** (order + 1) <= MAX_MOMENT_CELLS:
            return order
    return 1


def _moments_of_block(a: np.ndarray, y: np.ndarray, theta: np.ndarray,
                      order: int = 3) -> np.ndarray:
    """Taylor moments of one block of rows around ``theta``, flattened, in slices."""
    total = None
    for start in range(0, len(a), MOMENT_SLICE_ROWS):
        part = _moments_of_rows(a[start:start + MOMENT_SLICE_ROWS],
                                y[start:start + MOMENT_SLICE_ROWS], theta, order)
        total = part if total is None else total + part
    return total


def _moments_of_rows(a: np.ndarray, y: np.ndarray, theta: np.ndarray,
                     order: int = 3) -> np.ndarray:
    p = a.shape[1]
    s = 1.0 / (1.0 + np.exp(-(a @ theta)))
    d1, d2, d3 = _sigmoid_derivatives(s)
    parts = [np.array([len(a)], dtype=float), a.T @ (s - y), ((a * d1[:, None]).T @ a).ravel()]
    if order >= 2:
        outer = (a[:, :, None] * a[:, None, :]).reshape(len(a), p * p)
        parts.append(((a * (d2 / 2.0)[:, None]).T @ outer).ravel())
        if order >= 3:
            parts.append(((outer * (d3 / 6.0)[:, None]).T @ outer).ravel())
    return np.concatenate(parts)


class _TaylorModel:
    """Gradient of the mean logistic loss near a centre, from summed moments."""

    def __init__(self, flat: np.ndarray, p: int, centre: np.ndarray):
        self.m = flat[0]
        self.g0 = flat[1:1 + p]
        rest = flat[1 + p:]
        self.h1 = rest[:p * p].reshape(p, p)
        rest = rest[p * p:]
        self.h2 = rest[:p ** 3].reshape(p, p, p) if len(rest) >= p ** 3 else None
        rest = rest[p ** 3:] if self.h2 is not None else rest
        self.h3 = rest[:p ** 4].reshape(p, p, p, p) if len(rest) >= p ** 4 else None
        self.centre = centre

    def exact_gradient(self) -> np.ndarray:
        return self.g0 / self.m

    def gradient(self, theta: np.ndarray) -> np.ndarray:
        d = theta - self.centre
        g = self.g0 + self.h1 @ d
        if self.h2 is not None:
            g = g + (self.h2 @ d) @ d
        if self.h3 is not None:
            g = g + ((self.h3 @ d) @ d) @ d
        return g / self.m


# Rows per cached block for the moment passes: large enough that a pass is
# a few tasks on small tables, small enough that a block fits in memory.
ROWS_PER_BLOCK = 250_000


def _design_blocks(df: DataFrame, features: Sequence[str], label: str):
    """Cache the design rows, an intercept first, as matrices, the label last."""
    values = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in [*features, label]])
    blocks, _ = matrix_blocks(df, values, len(features) + 2, ROWS_PER_BLOCK)
    return blocks


def _moment_pass(blocks, theta: np.ndarray) -> _TaylorModel:
    """One distributed pass: Taylor moments around ``theta``, summed in a tree.

    Each block contributes a fixed-size array (the moments of its rows);
    the arrays are added pairwise on the executors, so the driver receives
    one array whatever the number of blocks.
    """
    centre = np.array(theta, dtype=float)
    order = model_order(len(centre))
    total = (blocks.map(lambda block: _moments_of_block(block[:, :-1], block[:, -1], centre, order))
                   .treeReduce(np.add, depth=2))
    return _TaylorModel(np.asarray(total, dtype=float), len(centre), centre)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, alpha: float = 1e-3,
                 tol: float = 1e-4, max_iter: int = 100_000, segment: int = 100,
                 model_tolerance: float = 1e-8, max_segment: int = 400) -> LogisticModel:
    """Full-batch gradient descent from zero with intercept and no penalty.

    ``theta <- theta - alpha * X'(sigmoid(X theta) - y) / m``, stopping at
    the first step whose change has Euclidean norm below ``tol`` or after
    ``max_iter`` steps.  See the module notes for how steps are batched.
    """
    features = list(features)
    p = len(features) + 1
    data = _design_blocks(df, features, label)
    try:
        theta = np.zeros(p)
        model = _moment_pass(data, theta)
        passes, steps = 1, 0
        length = segment
        while steps < max_iter:
            trial, taken, stop_from = theta.copy(), 0, None
            while taken < length and steps + taken < max_iter:
                change = alpha * model.gradient(trial)
                if np.linalg.norm(change) < tol:
                    stop_from = trial
                    break
                trial = trial - change
                taken += 1
            reached = stop_from if stop_from is not None else trial
            if taken == 0:
                nxt, error = model, 0.0
            else:
                nxt = _moment_pass(data, reached)
                passes += 1
                error = np.linalg.norm(nxt.exact_gradient() - model.gradient(reached))
                if error > model_tolerance and length > 1:
                    length = max(1, length // 2)
                    continue
            theta, steps, model = reached, steps + taken, nxt
            if stop_from is not None:
                change = alpha * model.exact_gradient()
                if np.linalg.norm(change) >= tol:
                    continue
                theta = theta - change
                steps += 1
                break
            if error * 100 < model_tolerance:
                length = min(max_segment, length * 2)
        return LogisticModel(features, theta, steps, passes)
    finally:
        data.unpersist()


def logistic_probability(model: LogisticModel) -> Column:
    """sigmoid(intercept + sum of coefficient * feature) as a column expression."""
    z = F.lit(float(model.coefficients[0]))
    for name, coef in zip(model.features, model.coefficients[1:]):
        z = z + F.lit(float(coef)) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def predict_logistic(model: LogisticModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 when strictly above the threshold)."""
    prob = logistic_probability(model)
    return (df.withColumn("probability", prob)
              .withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int")))


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return df.agg(F.avg(hit).alias("accuracy"))


def compare_groups(df: DataFrame, cols: Sequence[str], group: str, zero_is_missing: Sequence[str] = ()) -> DataFrame:
    """``(feature, outcome, records, missing, mean, median, deviation)`` of each column in each group.

    A value is missing if it is null, not a number or, in some columns, zero.
    The median is exact.  Equal values are counted first, so a group's median
    needs its distinct values only.
    """
    def value(name: str) -> Column:
        number = F.col(name).cast("double")
        there = ~F.isnan(number) & ((number != 0) if name in zero_is_missing else F.lit(True))
        return F.struct(F.lit(name).alias("feature"), F.when(there, number).alias("value"))

    cells = df.select(F.col(group).cast("int").alias("outcome"), F.explode(F.array(*map(value, cols))).alias("cell"))
    counts = cells.groupBy("outcome", "cell.feature", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    there = F.when(F.col("value").isNotNull(), F.col("n"))
    stats = counts.groupBy("feature", "outcome").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(there), F.lit(0)).alias("known"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(there)).alias("mean"),
        F.percentile("value", 0.5, F.col("n")).alias("median"))
    # Squares are taken around the mean, for precision.
    off = (counts.join(F.broadcast(stats.select("feature", "outcome", "mean")), ["feature", "outcome"])
           .groupBy("feature", "outcome")
           .agg(F.sqrt(F.sum((F.col("value") - F.col("mean")) ** 2 * F.col("n")) / F.sum(there)).alias("deviation")))
    return stats.join(off, ["feature", "outcome"]).select(
        "feature", "outcome", "records", (F.col("records") - F.col("known")).alias("missing"), "mean", "median",
        "deviation")
