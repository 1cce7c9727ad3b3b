"""Rows of numbers held as NumPy matrices, for methods that pass over them many times."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame


def matrix_blocks(rows: DataFrame, values: Column, width: int, rows_per_block: int) -> tuple[RDD, int]:
    """Cache ``values``, an array of ``width`` doubles a row, as matrices of about ``rows_per_block`` rows.

    Returns the matrices, one for each partition that has rows, and the number
    of rows.  The partition count follows the row count, so a pass over a small
    table is one task and a large table spreads over as many as it needs.
    Numbers come in Arrow batches, never row by row; nulls become NaN.
    """
    chosen = rows.select(values.alias("values"))
    n = chosen.count()
    wanted = max(1, math.ceil(n / rows_per_block))
    current = chosen.rdd.getNumPartitions()
    if wanted < current:
        chosen = chosen.coalesce(wanted)
    elif wanted > current:
        chosen = chosen.repartition(wanted)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], ["packed"])

    def join(parts) -> Iterator[np.ndarray]:
        data = b"".join(part.packed for part in parts)
        if data:
            yield np.frombuffer(data).reshape(-1, width)

    return chosen.mapInArrow(pack, "packed binary").rdd.mapPartitions(join).persist(StorageLevel.MEMORY_AND_DISK), n
