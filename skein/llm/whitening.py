"""Whiten embeddings: rotate and scale them so that their leading components are uncorrelated.

The components are the leading eigenvectors of the vectors' covariance, found
by Chebyshev-filtered subspace iteration.  A small block of directions is
multiplied by the covariance again and again; the covariance itself is never
built.  Each multiplication is one pass over the centred vectors, which stay
distributed, and only the block comes back.  A Chebyshev polynomial of the
covariance damps the directions that aren't wanted; QR and a Rayleigh-Ritz
step then sort out the block, until the residuals certify every component and
a search outside the block shows that none was missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Further directions in the block: the more there are, the faster it converges.
GUARD = 16
DEGREE = 12
# Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
# Eigenvalues below this share of the largest one are rounding errors.
RANK_SHARE = 1e-12
PROBE_STEPS = 12
MOST_ROUNDS = 500
# Numbers that one task multiplies in each pass; with fewer, starting the task takes longer than its work.
TASK_CELLS = 1 << 20


class ComponentsNotCertified(RuntimeError):
    """Raised when the residuals are still too large after ``MOST_ROUNDS`` rounds."""


@dataclass
class Whitening:
    """Mean of each dimension, components as columns, their eigenvalues, and the covariance's trace."""

    base: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.base) - self.rest) @ self.components / np.sqrt(self.eigenvalues)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, has only finite entries and is as long as most others.

    Of several lengths that are equally frequent the greatest counts.
    """
    good = table.filter(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False))))
    length = (good.groupBy(F.size(vector).alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    return good.filter(F.size(vector) == (length["size"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            block = _matrix(batch.column(0)).astype(float)
            yield pa.record_batch([pa.array([len(block)], pa.int64()), pa.array([block.tobytes()])], ["n", "block"])


def _extent(multiply: Callable, start: np.ndarray, found: np.ndarray, steps: int) -> tuple[float, float, np.ndarray]:
    """Bounds of the eigenvalues outside ``found`` by Lanczos steps, and the direction of the largest."""
    def outside(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
        return vector

    basis, rows = [], []
    vector = outside(start)
    left = 0.0
    for _ in range(min(steps, len(start) - found.shape[1])):
        vector = vector / np.linalg.norm(vector)
        basis.append(vector)
        vector = outside(multiply(vector[:, None])[:, 0])
        known = np.array(basis)
        rows.append(known @ vector)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
        left = float(np.linalg.norm(vector))
        if left <= 1e-12 * max(abs(rows[0][0]), 1e-300):
            left = 0.0
            break
    small = np.zeros((len(basis), len(basis)))
    for j, row in enumerate(rows):
        small[:len(row), j] = small[j, :len(row)] = row
    values, turns = np.linalg.eigh(small)
    return (max(0.0, values[0] - left * abs(turns[-1, 0])), values[-1] + left * abs(turns[-1, -1]),
            np.array(basis).T @ turns[:, -1])


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], dim: int, wanted: int = COMPONENTS,
                       guard: int = GUARD, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors of the symmetric matrix behind ``multiply``.

    ``multiply`` returns the product of the positive semidefinite matrix with
    a block of columns.
    """
    rng = np.random.default_rng(seed)
    wanted = min(wanted, dim)
    width = min(dim, wanted + guard)
    least = 0.0
    if width < dim:
        least, _, _ = _extent(multiply, rng.standard_normal(dim), np.empty((dim, 0)), PROBE_STEPS)
    block = np.linalg.qr(rng.standard_normal((dim, width)))[0]
    for _ in range(MOST_ROUNDS):
        # Rayleigh-Ritz: the best eigenvectors within the block, largest first.
        product = multiply(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 0:
            return values[:wanted], block[:, :wanted]
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if residuals.max() <= TOLERANCE * dim * values[0]:
            if width == dim:
                return values[:wanted], block[:, :wanted]
            _, largest, missed = _extent(multiply, rng.standard_normal(dim), block, dim)
            if largest <= values[wanted - 1] * (1 + 1e-9) + TOLERANCE * dim * values[0]:
                return values[:wanted], block[:, :wanted]
            block = np.linalg.qr(np.column_stack([block[:, :-1], missed]))[0]
            continue

        # Components already found are kept out of the filter, for they would
        # drown the others.  The polynomial stays below 1 from ``least`` to the
        # block's smallest value and grows fast above; its degree is held down
        # where the largest value left is far above the last wanted one.
        done = int(np.argmax(residuals > TOLERANCE * dim * values[0]))
        found, largest = block[:, :done], values[done]
        top = max(values[-1], least + 1e-7 * largest)
        centre, half = (top + least) / 2, (top - least) / 2
        growth = np.arccosh(np.maximum(1, (values[[done, wanted - 1]] - centre) / half))
        degree = int(np.clip(18 / max(growth[0] - growth[1], 1e-9), 1, DEGREE))
        before, now = block[:, done:], (product[:, done:] - centre * block[:, done:]) / half
        for _ in range(degree - 1):
            now -= found @ (found.T @ now)
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
        block = np.linalg.qr(np.column_stack([found, now]))[0]
    raise ComponentsNotCertified(f"largest residual {residuals.max():g} after {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, vector: str = "vector", wanted: int = COMPONENTS) -> Whitening | None:
    """Find the whitening of ``vectors``, all finite and of one length; None if they don't vary.

    Entries are whole numbers or fractions; their mean is taken off before
    anything is multiplied, so a large common offset costs no precision.
    Small partitions are put together first, since every pass starts a task for each.
    """
    dim = vectors.select(F.size(vector)).first()
    if dim is None or dim[0] < 1:
        return None
    dim = dim[0]
    sums = vectors.agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.avg(F.get(vector, F.lit(i))) for i in range(dim)]).alias("mean")).first()
    n, base = sums["n"], np.floor(np.array(sums["mean"], dtype=float))
    blocks = (vectors.select(F.col(vector).cast("array<double>")).coalesce(max(1, math.ceil(n * dim / TASK_CELLS)))
              .mapInArrow(_pack, "n long, block binary").rdd
              .map(lambda row: np.frombuffer(row["block"]).reshape(row["n"], -1) - base)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # What is left of the mean is small, so this sum loses nothing.
        rest = blocks.map(lambda block: block.sum(axis=0)).treeReduce(np.add) / n
        trace = blocks.map(lambda block: np.square(block - rest).sum()).treeReduce(np.add) / n
        if not trace > 0:
            return None

        def multiply(columns: np.ndarray) -> np.ndarray:
            def part(block: np.ndarray) -> np.ndarray:
                centred = block - rest
                return centred.T @ (centred @ columns)

            return blocks.map(part).treeReduce(np.add) / n

        values, components = leading_components(multiply, dim, wanted)
        kept = values > RANK_SHARE * values[0]
        found = Whitening(base, rest, components[:, kept], values[kept], float(trace), 0.0)

        def moments(block: np.ndarray) -> np.ndarray:
            white = (block - rest) @ found.components / np.sqrt(found.eigenvalues)
            return np.vstack([white.sum(axis=0), white.T @ white])

        total = blocks.map(moments).treeReduce(np.add) / n
        covariance = total[1:] - np.outer(total[0], total[0])
        found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
        return found
    finally:
        blocks.unpersist()


def whiten(vectors: DataFrame, vector: str = "vector", keep: Sequence[str] = ("vec_id",),
           wanted: int = COMPONENTS) -> DataFrame:
    """``(*keep, component, whitened, explained, identity_error)``: up to ``wanted`` rows for each vector.

    Components are numbered from 1 by falling variance; ``explained`` is the
    share of all variance along the component, ``identity_error`` how far the
    covariance of the whitened vectors is from the identity at most.  Vectors
    that :func:`usable_vectors` leaves out have no rows; repeated rows count
    each time.  Directions in which the
    vectors don't vary are no components, so equal vectors give no rows.
    """
    good = usable_vectors(vectors, vector)
    schema = vectors.select(*keep).schema
    for name, kind in (("component", "integer"), ("whitened", "double"), ("explained", "double"),
                       ("identity_error", "double")):
        schema = schema.add(name, kind)
    found = fit_whitening(good, vector, wanted)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        k = len(found.eigenvalues)
        for batch in batches:
            if not batch.num_rows:
                continue
            white = found.apply(_matrix(batch.column(len(keep))).astype(float))
            rows = batch.select(list(range(len(keep)))).take(pa.array(np.repeat(np.arange(len(white)), k)))
            yield pa.record_batch(
                [*rows.columns, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(white))),
                 pa.array(white.ravel()), pa.array(np.tile(found.eigenvalues / found.trace, len(white))),
                 pa.array(np.full(white.size, found.identity_error))], schema=None, names=schema.names)

    return good.select(*keep, F.col(vector).cast("array<double>").alias("_vector")).mapInArrow(run, schema)
