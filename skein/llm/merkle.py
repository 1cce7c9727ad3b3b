"""Merkle manifest of a corpus: prove each document against one root digest.

The documents of a source are the leaves of one tree, in order of their ids;
the sources' top digests are the leaves of a last tree, whose top is the root.
Three neighbours at a time are hashed into their parent.  Every node is stored
as a row with a link to its parent and the digests of the siblings beside it,
so a recursive SQL query can climb from any leaf to the root and fold a
document's digest on the way: only an unchanged document arrives at the root.

Digests are lower-case hexadecimal SHA-256 where they are hashed or returned,
and bytes where they are stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.relational import global_rank, lookup_join
from skein.session import ensure_checkpoint_dir

ARITY = 3
# Leaves under one group of nodes that a task hashes at once: a power of ARITY.
BLOCK = ARITY ** 8
# The id of a node is the place of its first leaf plus its height times this.
HEIGHT = 1 << 56
# Nodes above more than one in so many leaves are broadcast to the climb; a
# level has no more of them than this.
BUSY_NODES = 200_000

NODES = ("tree string, size long, place long, node long, digest binary, leaves long, parent long, "
         "before binary, after binary")
MEMBER = ["tree", "size", "place", "node", "digest", "leaves"]

CLIMB = """
WITH RECURSIVE climb (place, height, siblings, folded, node) AS (
  SELECT place, height, siblings, folded, node FROM {start}
  UNION ALL
  SELECT {hint} c.place, c.height + 1, concat(n.before, n.after),
         unhex(sha2(concat(lower(hex(n.before)), lower(hex(c.folded)), lower(hex(n.after))), 256)), n.parent
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT * FROM climb LIMIT ALL
"""


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash_block(most: int) -> Callable[[pa.Table], pa.Table]:
    """Function that links up to ``most`` neighbours of one tree to the nodes above them.

    The one node left at the top has no parent yet; its size and place are
    those it has among the tops of the tree's other blocks.
    """
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, size, block = (table[c][0].as_py() for c in ("tree", "size", "block"))
        level = list(zip(table["node"].to_pylist(), table["digest"].to_pylist(), table["leaves"].to_pylist()))
        rows, width = [], 1
        while size > 1 and width < most:
            above = []
            for first in range(0, len(level), ARITY):
                run = level[first:first + ARITY]
                parent = run[0][0] + HEIGHT
                digests = [digest for _, digest, _ in run]
                rows.extend((None, None, None, node, None, leaves, parent, b"".join(digests[:at]),
                             b"".join(digests[at + 1:])) for at, (node, _, leaves) in enumerate(run))
                above.append((parent, sha256("".join(d.hex() for d in digests).encode()).digest(),
                              sum(leaves for _, _, leaves in run)))
            level, size, width = above, -(-size // ARITY), width * ARITY
        rows.extend((tree, size, block, *top, None, None, None) for top in level)
        kinds = [pa.string(), *[pa.int64()] * 3, pa.binary(), *[pa.int64()] * 2, *[pa.binary()] * 2]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        [*MEMBER, "parent", "before", "after"])

    return link


def _grow(members: DataFrame, folder: str) -> DataFrame:
    """Build the trees over ``members`` and return their tops.

    A member has its tree, the tree's size, its place in it from 0, its node
    id, digest and number of leaves.  Each pass writes as many levels as a
    block holds, so a tree of any size needs few passes.
    """
    spark, tops, step = members.sparkSession, None, 0
    while True:
        path = f"{folder}/pass={step}"
        (members.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
         .applyInArrow(_hash_block(BLOCK), NODES).write.parquet(path))
        highest = spark.read.schema(NODES).parquet(path).filter("parent IS NULL").select(MEMBER)
        done = highest.filter("size = 1")
        tops = done if tops is None else tops.unionByName(done)
        members = highest.filter("size > 1")
        if members.isEmpty():
            return tops
        step += 1


def build_manifest(leaves: DataFrame, path: str | None = None) -> str:
    """Write the manifest of ``leaves`` (doc_id, source, digest) and return its folder.

    ``leaves/`` holds the given columns, further ones included, with each
    leaf's ``place`` in the corpus and its source's top digest ``subroot``;
    ``sources/`` and ``top/`` hold the linked nodes.  Null sources are one
    source, which comes first; ids ascend, null ids first; rows that repeat an
    id are ordered by digest, so the same rows always give the same root.  An
    empty corpus has a manifest without nodes.
    """
    spark = leaves.sparkSession
    path = path or f"{ensure_checkpoint_dir(spark)}/manifest-{uuid.uuid4().hex}"
    # A letter before each name keeps an empty one apart from null.
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    ranked = global_rank(leaves.withColumn("tree", tree),
                         [F.col(c).asc_nulls_first() for c in ("tree", "doc_id", "digest")], "rank")
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    members = lookup_join(ranked.select("tree", "rank", "digest"), trees, ["tree"], frequency="size")
    tops = _grow(members.select("tree", "size", (F.col("rank") - F.col("first")).alias("place"),
                                F.col("rank").alias("node"), F.unhex("digest").alias("digest"),
                                F.lit(1).cast("long").alias("leaves")), f"{path}/sources")

    ordered = global_rank(tops.drop("size", "place"), [F.col("tree").asc()], "place")
    _grow(ordered.select(F.lit("").alias("tree"), F.lit(tops.count()).cast("long").alias("size"),
                         (F.col("place") - 1).alias("place"), "node", "digest", "leaves"), f"{path}/top")

    subroots = tops.select("tree", F.lower(F.hex("digest")).alias("subroot"), "leaves")
    (lookup_join(ranked, subroots, ["tree"], frequency="leaves").drop("tree", "leaves")
     .withColumnRenamed("rank", "place").write.parquet(f"{path}/leaves"))
    return path


def audit(spark: SparkSession, path: str, claimed: str = "digest") -> DataFrame:
    """Climb from every leaf of the manifest at ``path`` to the root.

    Returns the leaf rows with ``root``, ``proof_sha256`` (a digest of all
    siblings met, from left to right and upwards), ``folded_root`` (what the
    digest in the column ``claimed`` becomes when it is hashed with them) and
    ``verified``, whether that is the root.  A null claim proves nothing: its
    folded root is null and it is not verified.
    """
    leaves = spark.read.parquet(f"{path}/leaves")
    sources, top = (spark.read.schema(NODES).parquet(f"{path}/{part}/pass=*") for part in ("sources", "top"))
    nodes = (sources.unionByName(top).filter("parent IS NOT NULL")
             .select("node", "parent", "before", "after", "leaves"))
    root = top.filter("parent IS NULL AND size = 1").select("node", F.lower(F.hex("digest")).alias("digest")).first()
    busy = F.col("leaves") * BUSY_NODES > leaves.count()
    start = leaves.select("place", F.lit(0).alias("height"), F.lit(b"").alias("siblings"),
                          F.unhex(claimed).alias("folded"), F.col("place").alias("node"))

    # Few leaves share a low node, so those are joined by shuffling.  All
    # leaves pass the nodes near the root, which are few and are broadcast.
    steps = f"{path}/climb-{uuid.uuid4().hex}"
    spark.sql(CLIMB.format(start="{start}", nodes="{nodes}", hint=""), start=start,
              nodes=nodes.filter(~busy)).write.parquet(steps)
    low, high = spark.read.parquet(steps), nodes.filter(busy)
    arrived = low.join(F.broadcast(high.select("node")), "node", "left_semi").select(low.columns)
    upper = spark.sql(CLIMB.format(start="{start}", nodes="{nodes}", hint="/*+ BROADCAST(n) */"),
                      start=arrived.withColumn("siblings", F.lit(b"")), nodes=high)
    met = F.transform(F.array_sort(F.collect_list(F.struct("height", "siblings"))),
                      lambda step: F.lower(F.hex(step["siblings"])))
    # Only siblings, and what arrives at the root, have to travel once more.
    at_root = F.col("node") == F.lit(root.node if root else None).cast("long")
    climbed = (low.unionByName(upper).filter(at_root | (F.octet_length("siblings") > 0))
               .select("place", "height", "siblings", F.when(at_root, F.col("folded")).alias("folded"))
               .groupBy("place").agg(F.sha2(F.array_join(met, ""), 256).alias("proof_sha256"),
                                     F.lower(F.hex(F.max("folded"))).alias("folded_root")))
    top_digest = F.lit(root.digest if root else None).cast("string")
    return (leaves.join(climbed, "place").withColumn("root", top_digest)
            .withColumn("verified", F.coalesce(F.col("folded_root") == top_digest, F.lit(False))))
