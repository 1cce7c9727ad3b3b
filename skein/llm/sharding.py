"""Uniform shuffle of a table into shards of exact size.

The shuffle has three steps.  Rows are dealt to source blocks and put in
random order there; a communication matrix, drawn from the multivariate
hypergeometric law, says how many rows each source block sends to each target
block; rows go where the matrix says and are put in random order again.  The
result is a uniform permutation although no task ever sees more than a block,
and the sizes of all target blocks are known before any row moves.

A shard is a run of consecutive target blocks, so slots inside a shard are
numbered without a window over the whole shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that a block should hold, and the least and most blocks on either side.
# The most keeps the matrix small enough for the Spark driver.
BLOCK_ROWS = 200_000
FEWEST_BLOCKS, MOST_BLOCKS = 128, 1024


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` split into ``parts`` sizes at most one apart, larger ones first."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken without replacement are good ones.

    Inverts the distribution function built from ratios of neighbouring
    probabilities, for populations of any size.  Values further than 12
    standard deviations from the mean, with less than 1e-30 of the mass, are
    left out.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    share = good / (good + bad)
    mean, reach = drawn * share, 12 * (drawn * share * (1 - share)) ** 0.5 + 12
    first, last = max(low, int(mean - reach)), min(high, int(mean + reach))
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(mass, rng.random() * mass[-1]))


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> list[list[int]]:
    """Rows each source block sends to each target block; both margins are exact."""
    rng = np.random.default_rng(seed)
    room, matrix = list(targets), []
    for rows in sources:
        left, rest, sent = rows, sum(room), []
        for j, free in enumerate(room):
            rest -= free
            sent.append(draw_hypergeometric(rng, free, rest, left))
            left -= sent[j]
            room[j] -= sent[j]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0,
                        source_blocks: int | None = None, blocks_per_shard: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 per shard).

    Shard sizes are at most one apart.  The order depends on the seed and on
    the rows' contents only, so a rerun or a recomputed partition agrees.
    Null values are ordinary content.  Rows equal in every column cannot be
    told apart and share a source block.  An empty table stays empty.  Columns
    named ``shard`` or ``slot`` in the input are replaced.

    Only the matrix of ``source_blocks`` x ``shards * blocks_per_shard``
    counts passes through the Spark driver.  Both follow from the number of
    rows unless they are given.
    """
    if source_blocks is None or blocks_per_shard is None:
        blocks = min(MOST_BLOCKS, max(FEWEST_BLOCKS, rows.count() // BLOCK_ROWS))
        source_blocks, blocks_per_shard = source_blocks or blocks, blocks_per_shard or -(-blocks // shards)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    content = [F.col(f"`{c}`") for c in rows.columns]
    marked = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.xxhash64(F.lit(seed), *content).alias("first"),
        F.xxhash64(F.lit(seed), F.lit("second"), *content).alias("second"),
    ).withColumn("source", F.pmod("first", F.lit(source_blocks)).cast("int"))

    counted = dict(marked.groupBy("source").count().collect())
    sources = [counted.get(i, 0) for i in range(source_blocks)]
    per_shard = even_sizes(sum(sources), shards)
    targets = [size for whole in per_shard for size in even_sizes(whole, blocks_per_shard)]
    matrix = communication_matrix(sources, targets, seed)
    ends = [np.cumsum(sent).tolist() for sent in matrix]
    starts = [sum(targets[i - i % blocks_per_shard:i]) for i in range(len(targets))]

    def constant(values, kind):
        return F.from_json(F.lit(json.dumps(values)), kind)

    local = Window.partitionBy("source").orderBy("second", "first")
    sent = marked.withColumn("place", F.row_number().over(local) - 1).withColumn(
        "target", F.size(F.filter(F.get(constant(ends, "array<array<bigint>>"), F.col("source")),
                                  lambda end: end <= F.col("place"))))
    again = Window.partitionBy("target").orderBy(F.xxhash64("second", F.lit(seed)), "first")
    slot = F.row_number().over(again) - 1 + F.get(constant(starts, "array<bigint>"), F.col("target"))
    return sent.select("row.*",
                       F.floor(F.col("target") / blocks_per_shard).cast("int").alias("shard"),
                       slot.cast("long").alias("slot"))


def write_shards(rows: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write whole rows, shuffled uniformly, into one folder ``shard=<n>`` for each shard.

    Each row keeps its ``slot``, its place in the shard.
    """
    (shuffle_into_shards(rows, shards, seed).write.option("compression", "zstd").partitionBy("shard")
     .parquet(path))
