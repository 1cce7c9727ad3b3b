"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 16 << 20


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """Mark ``table`` for broadcast if it has at most ``rows`` narrow rows.

    A larger table is left to Spark, which then shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= rows else table


def text_slices(batch: pa.RecordBatch, column: str = "text",
                most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece take ``most_bytes`` at most.

    A single longer text is a piece of its own.  Null texts become empty.
    """
    place = batch.schema.get_field_index(column)
    texts = pc.fill_null(batch.column(place), "")
    batch = batch.set_column(place, column, texts)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, split at ASCII white space.

    Returns the word numbers of all texts one after the other, the bounds of
    each text in them (one more than there are texts), and the distinct words.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(trimmed)
    flat = pc.list_flatten(lists)
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    if empty.any():
        blank = pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
        codes = codes[~blank[codes]]
        counts[empty] = 0
    return codes, np.concatenate([[0], np.cumsum(counts)]), coded.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()),
                       np.uint64, len(words))
