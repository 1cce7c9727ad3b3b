"""Join near-duplicate texts by the Jaccard similarity of their word five-grams.

MinHash bands propose pairs.  Pairs are compared a few MinHash values at a
time and dropped as soon as the posterior probability of reaching the
threshold falls below a tolerance (BayesLSH, Satuluri and Parthasarathy,
2012).  What is left connects texts into clusters, and inside each cluster the
similarities are computed exactly.

No group of similar texts is ever listed pair by pair: the first comparison
keeps one link per text that joins two clusters, the second returns counts.
Large groups are dealt out in blocks, so each task compares two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.common import split_words, text_slices, word_hashes
from skein.operators.graph import component_labels
from skein.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 25, 5
VALUES = 128
STEP = 32
TOLERANCE = 1e-4
BUCKET_BLOCK = 1000
CLUSTER_BLOCK = 256
MATRIX_COLUMNS = 8192


def least_agreements(looked_at: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Agreements among ``looked_at`` MinHash values below which a pair is dropped.

    Under a uniform prior, the similarity given m of n agreements follows
    Beta(m + 1, n - m + 1); it reaches t with the probability that a binomial
    variable of n + 1 trials of chance t is at most m.
    """
    n, reached = looked_at + 1, 0.0
    for m in range(looked_at + 1):
        reached += comb(n, m) * threshold ** m * (1 - threshold) ** (n - m)
        if reached >= tolerance:
            return m
    return looked_at


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int | None]]:
    """Shingle hashes of all texts, the bounds of each text, and a hash of its words.

    A text of one to four words is one shingle; one without words has none.
    """
    codes, bounds, words = split_words(texts)
    hashes = word_hashes(words)[codes]
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
    joined = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(factors):
        joined[:max(len(hashes) - i, 0)] += hashes[i:] * factor
    joined ^= joined >> np.uint64(29)
    joined *= np.uint64(0xBF58476D1CE4E5B9)
    joined ^= joined >> np.uint64(32)
    counts = np.diff(bounds)
    wholes = [xxhash.xxh3_64_intdigest(hashes[a:b].tobytes()) - (1 << 63) for a, b in zip(bounds, bounds[1:])]
    number = np.minimum(counts, np.maximum(counts - SHINGLE_WORDS + 1, 1))
    inside = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)
    kept = joined[inside < np.repeat(number, counts)]
    ends = np.concatenate([[0], np.cumsum(number)])
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        kept[ends[i]] = np.uint64(wholes[i] + (1 << 63))
    return kept, ends, wholes


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Low 16 bits of each MinHash value, a row per text; texts without shingles get zeros."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1 << 31, 1 << 32, VALUES, np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, VALUES, np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, VALUES), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    start = 0
    while start < len(filled):
        first = bounds[filled[start]]
        stop = max(start + 1, int(np.searchsorted(bounds[filled + 1], first + 65536, side="right")))
        own = filled[start:stop]
        part, begins = low[first:bounds[own[-1] + 1]], bounds[own] - first
        for k in range(VALUES):
            out[own, k] = np.minimum.reduceat(part * factors[k] + shifts[k], begins) & np.uint32(0xFFFF)
        start = stop
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            hashes, bounds, wholes = shingles(part.column("text"))
            values = [row.tobytes() if filled else None
                      for row, filled in zip(signatures(hashes, bounds), np.diff(bounds))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(wholes, pa.int64()),
                 pa.array(values, pa.binary())], names=["doc_id", "text_key", "node", "signature"])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group is cut; ``key`` numbers the groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the texts of each block whose MinHash values stay similar enough."""
    looks = [(n, least_agreements(n)) for n in range(STEP, VALUES + 1, STEP)]
    for table in _whole_groups(batches, "cell"):
        cells, nodes = table["cell"].to_numpy(), table["node"].to_numpy()
        part, same = table["part"].to_numpy(), table["same"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
        starts, ends = np.searchsorted(cells, cells), np.searchsorted(cells, cells, side="right")
        clusters = ends - starts  # at each cell's start: its clusters so far
        root, links = np.arange(len(cells)), []
        left, apart = np.arange(len(cells)), 0
        while len(left):
            apart += 1
            left = left[(left + apart < ends[left]) & (clusters[starts[left]] > 1)]
            right = left + apart
            open_ = (root[left] != root[right]) & (same[left] | (part[left] != part[right]))
            a, b = left[open_], right[open_]
            agreed = np.zeros(len(a), np.int64)
            for upto, least in looks:
                agreed += (values[a, upto - STEP:upto] == values[b, upto - STEP:upto]).sum(1)
                alive = agreed >= least
                a, b, agreed = a[alive], b[alive], agreed[alive]
            for i, j in zip(a, b):
                if root[i] != root[j]:
                    group = slice(starts[i], ends[i])
                    root[group][root[group] == root[j]] = root[i]
                    clusters[starts[i]] -= 1
                    links.append((nodes[i], nodes[j]))
        found = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["u", "v"])


def shared_counts(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that every two texts share, and the distinct shingles of each."""
    n = len(bounds) - 1
    owners = np.repeat(np.arange(n), np.diff(bounds))
    codes = np.unique(hashes, return_inverse=True)[1]
    pairs = np.unique(codes * n + owners)
    codes, owners = pairs // n, pairs % n
    shared = np.zeros((n, n))
    cuts = np.searchsorted(codes, np.arange(0, codes[-1] + 1 + MATRIX_COLUMNS, MATRIX_COLUMNS))
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        present = np.zeros((n, MATRIX_COLUMNS), np.float32)
        present[owners[a:b], codes[a:b] - number * MATRIX_COLUMNS] = 1
        present = present[:, present.any(0)]
        shared += present @ present.T
    return shared, np.bincount(owners, minlength=n)


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text of a block: documents it is linked to there, and the text that leads its links."""
    for table in _whole_groups(batches, "cell"):
        cells = table["cell"].to_numpy()
        for start in np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)):
            group = table.slice(start, np.searchsorted(cells, cells[start], side="right") - start)
            nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
            group = group.take(pa.array(first))
            hashes, bounds, _ = shingles(group["text"].combine_chunks())
            shared, sizes = shared_counts(hashes, bounds)
            linked = shared >= THRESHOLD * (sizes[:, None] + sizes - shared) - 1e-9
            part = group["part"].to_numpy()
            linked &= group["same"].to_numpy()[:, None] | (part[:, None] != part)
            np.fill_diagonal(linked, False)
            leader, before = np.arange(len(nodes)), None
            while before is None or (leader != before).any():
                before = leader
                leader = np.minimum(before, np.where(linked, before, len(nodes)).min(1))
            rows = np.flatnonzero(linked.any(1))
            links = linked @ group["copies"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[rows]), pa.array(nodes[leader[rows]]), pa.array(links[rows].astype(np.int64))],
                names=["u", "v", "links"])


def _in_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal each group's ``n`` members into blocks and repeat them for every two blocks that meet."""
    parts = F.ceil(F.col("n") / block)
    return (members.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
            .withColumn("same", F.col("other") == F.col("part"))
            .withColumn("cell", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))))


def join_ngrams(docs: DataFrame) -> DataFrame:
    """Near-duplicate class of each row of ``docs(doc_id, text)``.

    Returns ``(doc_id, class_id, n_links)``.  ``n_links`` counts the other
    rows whose five-word shingles reach a Jaccard similarity of 0.8, equal
    texts included; ``class_id`` is the smallest id among all rows connected
    by such links.  Texts with the same words in the same order are equal,
    whatever white space parts them; null, empty and blank texts are equal to
    each other and to nothing else.  Repeated rows are copies.  Null ids pass
    through, an empty table gives no rows, further columns are ignored.

    A pair at the threshold is missed with a probability of about 1 in
    10,000, and more similar ones far more rarely.
    """
    return _classes(docs).select("doc_id", "class_id", "n_links")


def _classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, component, class_id, n_links)``; ``component`` numbers the classes."""
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    signed = chosen.mapInArrow(_sign, f"doc_id {id_type}, text_key long, node long, signature binary").checkpoint()
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                       F.min(F.struct("doc_id", "text_key")).alias("sample"),
                                       F.first("signature").alias("signature"))

    width = 2 * BAND_VALUES
    bands = (texts.filter(F.col("signature").isNotNull())
             .select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
             .select("node", F.xxhash64("band", F.substring("signature", F.col("band") * width + 1, F.lit(width)))
                     .alias("bucket")))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = (bands.join(shared, "bucket")
               .join(texts.select("node", "signature"), "node"))
    blocks = _in_blocks(members, "bucket", BUCKET_BLOCK).select("cell", "node", "part", "same", "signature")
    candidates = (blocks.repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(_candidate_links, "u long, v long"))

    clusters = component_labels(candidates)
    clusters = (clusters.unionByName(clusters.select(F.col("component").alias("node"), "component"))
                .distinct())
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    compared = (clusters.join(sizes, "component")
                .join(texts.select("node", "copies", "sample"), "node"))
    # The text of one row stands for each node.  Ids may be null or shared by
    # different texts, so the text's own hash has to agree as well.
    rows = (chosen.join(compared, F.col("doc_id").eqNullSafe(F.col("sample.doc_id"))
                        & (F.col("text_key") == F.col("sample.text_key")))
            .select("component", "n", "node", "copies", "text").dropDuplicates(["node"]))
    blocks = _in_blocks(rows, "component", CLUSTER_BLOCK).select("cell", "node", "part", "same", "copies", "text")
    links = (blocks.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_exact_links, "u long, v long, links long").checkpoint())

    linked = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    classes = (texts.select("node", "first_id", "copies").join(linked, "node", "left")
               .join(component_labels(links.select("u", "v")), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    firsts = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    result = (classes.join(firsts, "component")
              .select("node", "component", "class_id",
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint())
    return signed.select("doc_id", "text_key", "node").join(result, "node").drop("node")


def keep_first_of_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that with the smallest id.

    A row without an id stays only if no row of its class has one.
    """
    first = (_classes(docs).groupBy("component")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"))
             .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")))
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id"))
                      & (F.xxhash64("text") == F.col("first_key")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
