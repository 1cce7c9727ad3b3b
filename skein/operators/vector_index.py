"""Approximate vector search over an index stored once and read in part.

The corpus is dealt into lists of similar vectors and stored list by list, in
small Parquet row groups.  A search compares its queries with the lists
nearest them only.  Up to ten probed lists are read alone; of more, Spark skips
the row groups before the first and after the last.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.vector_blocks import nearest_rows
from skein.operators.vectors import (DIM, SIMILARITY_CELLS, _search, assign_clusters, lloyd, query_chunks, usable,
                                     with_query_ids)

# Most lists of an index; below that there are about sqrt(rows) of them.
MAX_LISTS = 4096
# The lists' centres are fitted to about this many rows for each list; every row is indexed.
ROWS_PER_CENTRE = 256
ROWS_PER_FILE = 500_000
ROW_GROUP_BYTES = 1 << 20
CALIBRATION_QUERIES = 64
TARGET_RECALL = 0.97


def _some(rows: DataFrame, key: str, total: int, wanted: int, seed: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, always the same ones; all if there are no more."""
    if total <= wanted:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) < int(wanted / total * (1 << 30)))


def build_index(corpus: DataFrame, path: str, questions: DataFrame | None = None, lists: int | None = None,
                target_recall: float = TARGET_RECALL, seed: int = 7, dim: int = DIM) -> None:
    """Store all usable rows of ``corpus`` (vec_id, embedding) as an index at ``path``.

    ``rows`` holds each row with its nearest centre's number; ``centres`` the
    centres, their numbers of rows, and how many lists a search has to probe.
    That number is fitted to a sample of ``questions`` (query_id, embedding)
    like those to come, or else of the corpus: it is the smallest that finds
    ``target_recall`` of their true neighbours.  ``centres`` is written last,
    so an index is complete once it exists.
    """
    rows = usable(corpus, dim=dim)
    spark, n = corpus.sparkSession, rows.count()
    lists = lists or min(MAX_LISTS, max(1, round(math.sqrt(n))))
    centres, _, _ = lloyd(_some(rows, "vec_id", n, ROWS_PER_CENTRE * lists, seed), lists, seed, max_iter=8, dim=dim)
    if not len(centres):
        centres = np.eye(1, dim)
    owners = assign_clusters(rows, centres, dim, keep_embedding=True)
    # Cut by id too, so a list that holds very many rows fills several files.
    (owners.withColumnRenamed("cluster", "list")
     .repartitionByRange(max(1, math.ceil(n / ROWS_PER_FILE)), "list", "vec_id").sortWithinPartitions("list")
     .write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/rows"))
    stored = read_rows(spark, path)
    sizes = dict(stored.groupBy("list").count().collect())

    if questions is None:
        questions = rows.select(F.col("vec_id").alias("query_id"), "embedding")
    asked = (usable(questions, dim=dim).orderBy(F.xxhash64(F.lit(seed), "query_id"), "query_id")
             .limit(CALIBRATION_QUERIES))
    probes = _probes_needed(stored, asked, centres, target_recall, dim) if n else 1
    spark.createDataFrame([(i, [float(x) for x in c], sizes.get(i, 0), probes) for i, c in enumerate(centres)],
                          "list int, centre array<double>, rows long, probes int"
                          ).coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")


def read_rows(spark: SparkSession, path: str, lists: Iterable[int] | None = None) -> DataFrame:
    """``(vec_id, embedding, list)`` of the index's rows, or of some lists only."""
    rows = spark.read.schema("vec_id long, embedding array<double>, list int").parquet(f"{path}/rows")
    return rows if lists is None else rows.filter(F.col("list").isin(sorted({int(i) for i in lists})))


def _probes_needed(stored: DataFrame, asked: DataFrame, centres: np.ndarray, target_recall: float, dim: int,
                   top_n: int = 10) -> int:
    """Smallest number of nearest lists that hold ``target_recall`` of the true neighbours."""
    hits = nearest_rows(stored.withColumnRenamed("list", "label"), asked, top_n).select("query_id", "label").collect()
    place = {}
    for targets, ids in query_chunks(asked, dim=dim):
        order = np.argsort(-(targets.vectors @ centres.T), axis=1, kind="stable")
        place |= {query: np.argsort(order[i]) for i, query in enumerate(ids)}
    needed = np.sort([place[hit.query_id][hit.label] + 1 for hit in hits])
    return int(needed[math.ceil(target_recall * len(needed)) - 1]) if len(needed) else len(centres)


def _nearest_lists(vectors: np.ndarray, centres: np.ndarray, sizes: np.ndarray, probes: int,
                   top_n: int) -> np.ndarray:
    """Each vector's ``probes`` nearest lists, and more while they hold under ``top_n`` rows; padded with -1."""
    chosen, step = [], max(1, SIMILARITY_CELLS // len(centres))
    for start in range(0, len(vectors), step):
        order = np.argsort(-(vectors[start:start + step] @ centres.T), axis=1, kind="stable")
        enough = (np.cumsum(sizes[order], axis=1) < top_n).sum(axis=1) + 1
        kept = np.arange(len(centres)) < np.maximum(enough, probes)[:, None]
        chosen.append(np.where(kept, order, -1)[:, :max(probes, enough.max())])
    width = max(c.shape[1] for c in chosen)
    return np.vstack([np.pad(c, ((0, 0), (0, width - c.shape[1])), constant_values=-1) for c in chosen])


def search_index(spark: SparkSession, path: str, queries: DataFrame, top_n: int = 10, dim: int = DIM) -> DataFrame:
    """``(query_id, rank, vec_id, similarity)``: close to the ``top_n`` most similar rows of each query.

    Similarities are exact.  Each query gets ``top_n`` rows if the index has
    that many.
    """
    table = sorted(spark.read.parquet(f"{path}/centres").collect(), key=lambda row: row.list)
    centres, sizes = np.array([row.centre for row in table]), np.array([row.rows for row in table])
    found = None
    for targets, ids in query_chunks(queries, dim=dim) if sizes.sum() else ():
        near = _nearest_lists(targets.vectors, centres, sizes, table[0].probes, top_n)
        hits = with_query_ids(_search(read_rows(spark, path, near[near >= 0]), targets, top_n, label_col="list",
                                      probes=near, dim=dim), ids)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, similarity double")
    return found.select("query_id", "rank", "vec_id", "similarity")


def index_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete index is stored at ``path``."""
    try:
        return not spark.read.parquet(f"{path}/centres").isEmpty()
    except AnalysisException:
        return False
