"""Relational building blocks: projections, filters, joins, grouping, ranking.

All of them are thin, declarative DataFrame expressions so Catalyst can push
filters and column pruning into the scans and choose join strategies.  The
one piece with more to it is :func:`global_rank`, which numbers rows in a
total order without funnelling them through one partition.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import ensure_checkpoint_dir

# Strict year-month-day text: four-digit year, one- or two-digit month and day.
ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Most rows of a table that is broadcast, and the share of the rows, one in so
# many, above which a key of a larger table is looked up in a broadcast.
BROADCAST_ROWS = 200_000
HOT_KEYS = 20_000


def project(df: DataFrame, keep: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None,
            drop: Sequence[str] | None = None) -> DataFrame:
    """Keep some (or all) columns, then rename and drop."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if drop:
        out = out.drop(*drop)
    return out


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive); nulls never match."""
    return df.filter(F.col(col).contains(text))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` (case-sensitive, untrimmed)."""
    return df.filter(F.col(col).startswith(prefix))


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the regular expression matches the whole value.

    ``rlike`` searches, so the pattern is anchored with ``\\A`` and ``\\z``
    (``$`` would also accept a final line break).  ``.`` also matches line
    breaks, so ``J.*`` accepts exactly the values that start with ``J``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"(?s)\A(?:" + pattern + r")\z")


def filter_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose whole ``col`` matches ``pattern``."""
    return df.filter(full_match(col, pattern))


def strict_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-M-d`` text to a date; anything else, or no real day, is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def filter_after(df: DataFrame, col: str, day: _dt.date | str) -> DataFrame:
    """Rows whose date text names a real day strictly after ``day``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return df.filter(strict_iso_date(col) > F.lit(day))


def filter_greater(df: DataFrame, col: str, bound: float) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``bound``; nulls never match."""
    return df.filter(F.col(col) > F.lit(bound))


def filter_values(df: DataFrame, conditions: Mapping[str, object],
                  combine: str = "and") -> DataFrame:
    """Equality (scalar) and membership (list, tuple, set) tests, joined by AND or OR.

    Comparisons are exact and null never matches.
    """
    tests = []
    for name, value in conditions.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            tests.append(F.col(name).isin(sorted(value)))
        else:
            tests.append(F.col(name) == F.lit(value))
    if not tests:
        return df
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond & t) if combine == "and" else (cond | t)
    return df.filter(cond)


def inner_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Equi-join; Spark picks broadcast or sort-merge from the sides' sizes."""
    return left.join(right, on, "inner")


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner",
                frequency: str | None = None, size: int | None = None,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``rows`` with a table of one row per key, however many rows share one key.

    A table of at most ``broadcast_rows`` rows is broadcast.  Beyond that,
    only the keys that hold more than one in ``HOT_KEYS`` of the rows are: no
    more than ``HOT_KEYS`` keys can, so that part of the table stays small at
    any size.  All other keys are joined by shuffling both sides.

    ``frequency`` names a column of ``table`` with each key's number of rows;
    without it they are counted.  ``size`` is the number of rows of ``table``
    or a bound on it, if known.  ``how`` is ``inner`` or ``left``.
    """
    if (table.count() if size is None else size) <= broadcast_rows:
        return rows.join(F.broadcast(table), list(keys), how)
    counts = (table.select(*keys, F.col(frequency).alias("_n")) if frequency
              else rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("_n") * HOT_KEYS > total).select(*keys))
    often = rows.join(hot, list(keys), "left_semi").join(
        F.broadcast(table.join(hot, list(keys), "left_semi")), list(keys), how)
    return often.unionByName(rows.join(hot, list(keys), "left_anti").join(table, list(keys), how))


def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Keep every left row, with the matching right rows or nulls."""
    return left.join(right, on, "left")


def semi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows that have at least one match on the right (an EXISTS test)."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with no match on the right (a NOT EXISTS test)."""
    return left.join(right, on, "left_anti")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_by(df: DataFrame, keys: Sequence[str], col: str,
                      name: str = "count") -> DataFrame:
    """Distinct values of ``col`` per key.

    Spark plans this as a two-level aggregate keyed first by (keys, col), so
    a key holding a large share of the rows is spread over many tasks before
    the final per-key count.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def top_k(df: DataFrame, by: str, k: int, key: str | Sequence[str],
          rank_col: str | None = None) -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``key`` ascending.

    Sorting followed by a limit becomes a per-partition top-k and a merge of
    k rows per partition (``TakeOrderedAndProject``), never a full sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(by).desc()] + [F.col(c).asc() for c in keys]
    out = df.orderBy(*order).limit(k)
    if rank_col:
        # At most k rows remain, so one small window is fine here.
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    k: int | None, rank_col: str = "rank") -> DataFrame:
    """Number rows inside each group by ``order`` and keep the first k.

    With a k, Spark inserts a group-limit below the shuffle so each task
    forwards at most k rows per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(rank_col) <= k)
    return out


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in the given total order, without a global window.

    Rows are range-partitioned on the order, sorted inside each partition and
    numbered by position; the per-partition row counts (one small row per
    partition) give each partition's offset.  The order must be total (end it
    with a unique key) for the numbering to be deterministic.

    The placed rows are checkpointed: range bounds come from a sample, so
    placing the rows once for the counts and once for the result could put
    them in different partitions.  Rank narrow rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the position within the partition in the lower 33 bits.
    ranged = ranged.withColumn("_pos", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
                  .drop("_part", "_row", "_pos", "_offset"))


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group 1..n, a large group across several tasks.

    All rows are ranked together, group by group, and each group's first place
    is taken off.  The order must be total within a group, and ``group`` not null.
    """
    placed = global_rank(df, [F.col(group).asc(), *order], "_place")
    firsts = placed.groupBy(group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    return (lookup_join(placed, firsts, [group], frequency="_size")
            .withColumn(rank_col, F.col("_place") - F.col("_first") + 1).drop("_place", "_first", "_size"))


def among_first(df: DataFrame, order: Sequence[str], n: int) -> Column:
    """Whether a row of ``df`` is one of the first n by the columns ``order``.

    The columns must be unique together and not null.  Only they are ranked;
    the rows themselves are compared with the values at the cut and stay
    where they are.
    """
    ranked = global_rank(df.select(*order), [F.col(c).asc() for c in order], "_rank")
    cut = ranked.filter(F.col("_rank") == n).first()
    if cut is None:
        return F.lit(n > 0)
    return F.struct(*order) <= F.struct(*[F.lit(cut[c]).alias(c) for c in order])


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows present in either input, each once (SQL ``UNION``)."""
    return left.unionByName(right).distinct()


def union_tagged(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack tables of different shapes by column name, keeping duplicates."""
    tables = list(tables)
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
