"""Reject repetitive or incompressible text by its zstandard ratio.

Ordinary prose compresses within a band that depends on its length.  Text far
below the band repeats itself; text far above it is noise such as keys or
encoded bytes.  Fixed chunks are held against the band of their own length,
so a long document does not hide a bad half.  The bands can be fitted to
documents known to be good, which makes them much narrower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.llm.common import split_words, text_slices

# Up to so many bytes: least and greatest compressed share of ordinary text.
BANDS = ((512, 0.25, 1.10), (1024, 0.25, 0.90), (4096, 0.20, 0.80), (16384, 0.17, 0.75),
         (float("inf"), 0.10, 0.72))
Bands = tuple[tuple[float, float, float], ...]
# A fitted band takes so many good texts, and reaches so many deviations from their mean.
LEAST_TEXTS = 30
DEVIATIONS = 4
CHUNK_BYTES = 4096
MOST_BAD_CHUNKS = 0.5
SYMBOLS = r"[#*$%&|<>]"
BLANKS = " \t\n\x0b\x0c\r"

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()), T.StructField("ratio", T.DoubleType()),
    T.StructField("bad_chunks", T.DoubleType()),
])


def in_band(size: int, ratio: float, bands: Bands = BANDS) -> bool:
    """Whether text of ``size`` bytes compresses like ordinary text."""
    _, least, most = next(band for band in bands if size <= band[0])
    return least <= ratio <= most


def compression(text: bytes, compressor: zstandard.ZstdCompressor, bands: Bands = BANDS) -> tuple[float, float]:
    """Compressed share of the whole text, and the share of its bytes in chunks outside their band.

    What is left after the full chunks is judged with the bytes before it, as
    one more full chunk: a few bytes alone never compress.  Texts shorter than
    a chunk are judged as a whole only.
    """
    if not text:
        return 1.0, 0.0
    whole = len(compressor.compress(text)) / len(text)
    if len(text) < CHUNK_BYTES:
        return whole, 0.0
    bad = 0
    for start in range(0, len(text), CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES, len(text))
        ratio = len(compressor.compress(text[stop - CHUNK_BYTES:stop])) / CHUNK_BYTES
        bad += 0 if in_band(CHUNK_BYTES, ratio, bands) else stop - start
    return whole, bad / len(text)


def repeated_words(codes: np.ndarray, bounds: np.ndarray, distinct: int) -> np.ndarray:
    """Words of each text that lie in a run of three words found there twice or more."""
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(codes) < 3:
        return np.zeros(len(bounds) - 1, np.int64)
    pairs = pd.factorize(codes[:-2] * distinct + codes[1:-1])[0]
    runs = pd.factorize(pairs * distinct + codes[2:])[0]
    inside = text_of[:-2] == text_of[2:]
    owner = np.where(inside, text_of[:-2], len(bounds) - 1)
    runs = pd.factorize(runs * len(bounds) + owner)[0]
    again = (np.bincount(runs)[runs] > 1) & inside
    marked = np.zeros(len(codes), bool)
    for shift in range(3):
        marked[shift:len(codes) - 2 + shift] |= again
    return np.bincount(text_of[marked], minlength=len(bounds) - 1)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(batch: pa.RecordBatch, bands: Bands = BANDS) -> pa.RecordBatch:
    """Measures of one batch of ``(doc_id, text)``, in the columns of ``MEASURES``."""
    texts = batch.column("text")
    codes, bounds, words = split_words(texts)
    chars = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)[codes])])
    n_words, repeated = np.diff(bounds), repeated_words(codes, bounds, len(words))
    compressor = zstandard.ZstdCompressor(level=3)
    plain = texts.to_pylist()
    ratios = [compression(t.encode(), compressor, bands) for t in plain]
    failed = (n_words < 50) | (100 * repeated > 50 * n_words)
    normal = [in_band(size, whole, bands) and bad <= MOST_BAD_CHUNKS
              for size, (whole, bad) in zip(pc.binary_length(texts).to_pylist(), ratios)]
    columns = [n_words, chars[bounds[1:]] - chars[bounds[:-1]],
               pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
               [repeated_lines(t) for t in plain], repeated, failed, ~failed & np.array(normal, bool),
               [whole for whole, _ in ratios], [bad for _, bad in ratios]]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *[c if isinstance(c, pa.Array) else pa.array(c)
                                                                 for c in columns]],
                                      names=["doc_id", *MEASURES.fieldNames()])


def length_class(sizes: np.ndarray) -> np.ndarray:
    """Class ``k`` holds the sizes above 2^(k/2) up to 2^((k+1)/2)."""
    return np.ceil(np.round(2 * np.log2(np.maximum(sizes, 1)), 9)).astype(np.int64) - 1


def fit_bands(docs: DataFrame, labels: DataFrame) -> Bands:
    """Bands around the ratios of good texts, one for each class of lengths.

    ``labels(doc_id, quality)`` holds 1 for good documents.  All of them are
    used, and equal texts count once.  Lengths with few good texts keep the
    band of ``BANDS``, and so do all of them without labels.
    """
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    chosen = docs.filter("text <> ''").select("doc_id", "text")

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for part in text_slices(batch):
                texts = [t.encode() for t in part.column("text").to_pylist()]
                sizes = np.array([len(t) for t in texts], np.int64)
                shares = [len(compressor.compress(t)) / len(t) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(length_class(sizes)), pa.array(sizes),
                     pa.array(shares, pa.float64())], names=["doc_id", "class", "size", "ratio"])

    # Labels meet three numbers a text, so no text moves however many there are.
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    usual = (chosen.mapInArrow(ratios, f"doc_id {id_type}, class long, size long, ratio double")
             .join(good, "doc_id", "left_semi").select("class", "size", "ratio").distinct()
             .groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.avg("ratio").alias("mean"),
                                   F.stddev("ratio").alias("deviation"))
             .filter(F.col("n") >= LEAST_TEXTS).collect())
    fitted = {row["class"]: (row["mean"] - DEVIATIONS * row["deviation"], row["mean"] + DEVIATIONS * row["deviation"])
              for row in usual}
    ends = sorted({end for end, *_ in BANDS[:-1]} | {2 ** (k / 2) for c in fitted for k in (c, c + 1)})
    plain = [next(band[1:] for band in BANDS if end <= band[0]) for end in ends]
    return (*((end, *fitted.get(int(length_class(end)), band)) for end, band in zip(ends, plain)), BANDS[-1])


def compression_bands(docs: DataFrame, bands: Bands = BANDS) -> DataFrame:
    """One row of measures and a verdict for each row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts of under 50 words or with over half of their
    words in repeated three-word runs.  ``kept`` is false for those and for
    texts whose ``ratio`` (compressed share of the UTF-8 bytes) lies outside
    the band of its length, or that have over half of their bytes in chunks
    for which this holds (``bad_chunks`` is that share).
    A null text counts as empty: no words, ratio 1, not kept.  Repeated rows
    and null ids pass through, an empty table gives no rows, further columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (measure(part, bands) for part in text_slices(batch))

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(run, T.StructType([chosen.schema["doc_id"], *MEASURES.fields]))
