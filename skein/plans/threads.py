"""Reply-thread jobs over the post export.

Posts with an invalid parent id are left out; the remaining distinct posts
form the reply graph.  Threads are its weakly connected components, labelled
by their smallest node id (a missing parent included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators import graph as ops
from skein.session import job_folder
from skein.sources.tables import POSTS_SCHEMA, read_table, table_path

NTH_THREAD = 1
STARTER_RANKS = (1, 2, 3)


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_graph(read_table(spark, data_dir, "posts"))


def reply_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid post with its author."""
    return ops.vertices(reply_graph(spark, data_dir))


def reply_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per valid post, to its parent (null when it has none)."""
    return ops.edges(reply_graph(spark, data_dir))


def reply_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct replies received per parent id, missing parents included."""
    return ops.in_degrees(ops.edges(reply_graph(spark, data_dir)))


def most_replied_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-replied post present in the data, and whether all its replies are."""
    posts = read_table(spark, data_dir, "posts")
    return ops.most_replied(ops.post_graph(posts), posts, 1)


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the label of its reply thread."""
    return ops.connected_components(reply_graph(spark, data_dir))


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per thread, largest first, ranked."""
    return ops.component_sizes(ops.labelled_graph(reply_graph(spark, data_dir)))


def _labelled_and_sizes(spark: SparkSession, data_dir: str):
    labelled = ops.labelled_graph(reply_graph(spark, data_dir))
    # The labels feed both the ranking and the member lookup, so they are
    # materialized once instead of being recomputed by each branch.
    labelled = labelled.checkpoint(eager=True)
    return labelled, ops.component_sizes(labelled)


def nth_thread_members(spark: SparkSession, data_dir: str, n: int = NTH_THREAD) -> DataFrame:
    """Members of the n-th largest thread with their outgoing edge."""
    labelled, sizes = _labelled_and_sizes(spark, data_dir)
    return ops.nth_component_members(labelled, sizes, n)


def thread_starter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who began each of the three largest threads."""
    labelled, sizes = _labelled_and_sizes(spark, data_dir)
    return ops.thread_roots(labelled, sizes, STARTER_RANKS)


def thread_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many replies deep each post sits below the root of its chain."""
    return ops.reply_depths(reply_graph(spark, data_dir))


def run_thread_job(spark: SparkSession, source: str, out_dir: str, n: int = 1) -> DataFrame:
    """Whole thread job: clean the raw export, label threads, store the n-th largest.

    Reads the export with the declared schema, keeps posts with a valid
    parent id, labels threads once and stores the labels as a table that all
    later steps reuse, writes the chosen thread's members, and records the
    three largest thread sizes in ``out_dir/largest_sizes``.
    """
    posts = spark.read.schema(POSTS_SCHEMA).parquet(source)
    graph = ops.post_graph(posts)
    ops.labelled_graph(graph).write.mode("overwrite").parquet(f"{out_dir}/labels")
    labelled = spark.read.parquet(f"{out_dir}/labels")
    sizes = ops.component_sizes(labelled)
    top = sizes.filter(F.col("rank") <= 3).orderBy("rank")
    top.write.mode("overwrite").parquet(f"{out_dir}/largest_sizes")
    members = ops.nth_component_members(labelled, sizes, n)
    members.write.mode("overwrite").parquet(f"{out_dir}/members")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("userid", T.StringType()),
                           T.StructField("component", T.LongType()),
                           T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/members")


def largest_thread_sizes(spark: SparkSession, out_dir: str) -> list[int]:
    """The recorded sizes of the three largest threads (at most three values)."""
    return [r["size"] for r in spark.read.parquet(f"{out_dir}/largest_sizes")
            .orderBy("rank").collect()]


def largest_thread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole thread job on the post export; returns the largest thread's members."""
    out_dir = job_folder(spark, "largest_thread_job", data_dir)
    return run_thread_job(spark, table_path(data_dir, "posts"), out_dir, 1)


# -- SQL statements ---------------------------------------------------------

_GRAPH_CTE = """
g AS (
  SELECT DISTINCT tweetid AS id, userid,
         CASE WHEN regexp_full_match(in_reply_to_tweetid, '[0-9]{18}')
              THEN CAST(in_reply_to_tweetid AS BIGINT) END AS dst
  FROM posts
  WHERE in_reply_to_tweetid IS NULL OR regexp_full_match(in_reply_to_tweetid, '[0-9]{18}')
)"""

# Labels by reachability: every node reaches every node of its thread through
# the links read both ways; the label is the smallest one reached.
_LABEL_CTE = "RECURSIVE " + _GRAPH_CTE + """,
sym AS (
  SELECT id AS a, dst AS b FROM g WHERE dst IS NOT NULL AND dst <> id
  UNION SELECT dst, id FROM g WHERE dst IS NOT NULL AND dst <> id
), nodes AS (
  SELECT id AS node FROM g UNION SELECT dst FROM g WHERE dst IS NOT NULL
), reach(node, comp) AS (
  SELECT node, node FROM nodes
  UNION SELECT s.b, r.comp FROM reach r JOIN sym s ON s.a = r.node
), lab AS (
  SELECT node, min(comp) AS component FROM reach GROUP BY node
), lg AS (
  SELECT g.id, g.userid, g.dst, lab.component FROM g JOIN lab ON g.id = lab.node
), sizes AS (
  SELECT component, count(DISTINCT id) AS size,
         CAST(row_number() OVER (ORDER BY count(DISTINCT id) DESC, component) AS INTEGER) AS rank
  FROM lg GROUP BY component
)"""

REPLY_GRAPH_VERTICES_SQL = "WITH " + _GRAPH_CTE + " SELECT id, userid FROM g"

REPLY_GRAPH_EDGES_SQL = "WITH " + _GRAPH_CTE + " SELECT id AS src, dst FROM g"

REPLY_IN_DEGREES_SQL = "WITH " + _GRAPH_CTE + """
SELECT dst AS id, count(DISTINCT id) AS in_degree FROM g WHERE dst IS NOT NULL GROUP BY dst
"""

MOST_REPLIED_POST_SQL = "WITH " + _GRAPH_CTE + """, deg AS (
  SELECT dst AS id, count(DISTINCT id) AS in_degree FROM g WHERE dst IS NOT NULL GROUP BY dst
), top AS (
  SELECT * FROM deg WHERE id IN (SELECT id FROM g) ORDER BY in_degree DESC, id LIMIT 1
)
SELECT DISTINCT p.tweetid AS id, p.userid, p.tweet_text, p.reply_count, top.in_degree,
       p.reply_count = top.in_degree AS complete
FROM posts p JOIN top ON p.tweetid = top.id
"""

REPLY_COMPONENTS_SQL = "WITH " + _LABEL_CTE + " SELECT id, userid, component FROM lg"

THREAD_SIZES_SQL = "WITH " + _LABEL_CTE + " SELECT component, size, rank FROM sizes"

NTH_THREAD_MEMBERS_SQL = "WITH " + _LABEL_CTE + """
SELECT id, userid, component, id AS src, dst FROM lg
WHERE component = (SELECT component FROM sizes WHERE rank = 1)
"""

THREAD_STARTER_SQL = "WITH " + _LABEL_CTE + """, chosen AS (
  SELECT rank AS n, component FROM sizes WHERE rank <= 3
), members AS (
  SELECT * FROM lg WHERE component IN (SELECT component FROM chosen)
), roots AS (
  SELECT component, id AS root_id, userid AS root_userid FROM members WHERE dst IS NULL
  UNION
  SELECT component, dst, CAST(NULL AS VARCHAR) FROM members
  WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM members)
)
SELECT chosen.n, chosen.component, roots.root_id, roots.root_userid
FROM chosen LEFT JOIN roots ON chosen.component = roots.component
"""

LARGEST_THREAD_JOB_SQL = NTH_THREAD_MEMBERS_SQL

THREAD_DEPTHS_SQL = "WITH RECURSIVE " + _GRAPH_CTE + """,
d(id, root_id, depth) AS (
  SELECT id, id, 0 FROM g WHERE dst IS NULL
  UNION ALL
  SELECT id, dst, 1 FROM g WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM g)
  UNION ALL
  SELECT g.id, d.root_id, d.depth + 1 FROM g JOIN d ON g.dst = d.id
)
SELECT g.id, g.userid, d.root_id, CAST(d.depth AS BIGINT) AS depth
FROM g LEFT JOIN d ON g.id = d.id
"""
