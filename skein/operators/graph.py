"""Reply graphs: vertices, edges, in-degrees and weakly connected components.

A reply graph has one vertex per post and one edge from each post to the
post it replies to.  A parent that is missing from the data is still a node:
it joins its replies and can name their thread.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014).
Each round is a few joins and aggregations keyed by node, so the number of
rounds grows with the logarithm of the thread depth rather than with the
depth itself.  A node with millions of neighbours is handled by partial
aggregation and looked up in a broadcast of such nodes, not in one task.  Every round's
edge set is checkpointed to the session's checkpoint folder, which bounds
the lineage and lets a lost executor recompute at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.ids import parent_id, valid_parent_id
from skein.operators.relational import global_rank, lookup_join
from skein.session import ensure_checkpoint_dir


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the star rounds exceed their limit."""


def post_graph(posts: DataFrame, id_col: str = "tweetid", user_col: str = "userid",
               parent_col: str = "in_reply_to_tweetid") -> DataFrame:
    """Valid posts as ``(id, userid, dst)``, one row per distinct post.

    Rows whose parent id text is neither null nor 18 digits are left out;
    ``dst`` is the parent id as a number, or null.
    """
    valid = posts.filter(valid_parent_id(parent_col))
    return valid.select(F.col(id_col).alias("id"), F.col(user_col).alias("userid"),
                        parent_id(parent_col).alias("dst")).distinct()


def vertices(graph: DataFrame) -> DataFrame:
    """``(id, userid)`` of every post in the graph."""
    return graph.select("id", "userid")


def edges(graph: DataFrame) -> DataFrame:
    """``(src, dst)``: one edge per post; dst may be null or a missing post."""
    return graph.select(F.col("id").alias("src"), "dst")


def in_degrees(edge_df: DataFrame, keep_null: bool = False) -> DataFrame:
    """Distinct replying posts per parent: ``(id, in_degree)``.

    Posts with no replies are absent.  The null parent (posts that reply to
    nothing) is left out unless ``keep_null``.
    """
    edges_in = edge_df if keep_null else edge_df.filter(F.col("dst").isNotNull())
    return (edges_in.groupBy(F.col("dst").alias("id"))
                    .agg(F.count_distinct("src").alias("in_degree")))


def _small_star(e: DataFrame, nodes: int) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    linked = lookup_join(down, low, ["u"], frequency="n", size=nodes)
    neighbours = (linked.filter(F.col("v") != F.col("m"))
                        .select(F.col("v").alias("u"), F.col("m").alias("v")))
    centre = low.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centre).distinct()


def component_labels(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Smallest node id of each linked node's component: ``(node, component)``.

    ``links`` holds ``(u, v)`` pairs of node ids (direction is ignored).
    Nodes without links do not appear; they are their own component.

    Each round starts with one aggregation per node over its neighbours:
    the smallest neighbour (for the large star) and the numbers of smaller
    and larger neighbours.  Those counts also tell when to stop: the edges
    form a star forest, each edge leading from a node with one edge to a
    node with none, exactly when no node has two smaller neighbours or both
    a smaller and a larger one.  The large star then links every larger
    neighbour of u to that minimum (at most one row per edge, so duplicates
    are left for the small star's de-duplication), and the small star's
    edges are checkpointed as the next round's input.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    e = (links.filter(F.col("u").isNotNull() & F.col("v").isNotNull()
                      & (F.col("u") != F.col("v")))
              .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
              .distinct())
    e = e.checkpoint(eager=True)
    for _ in range(max_rounds + 1):
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stats = (both.groupBy("u")
                     .agg(F.min("v").alias("low"),
                          F.count_if(F.col("v") < F.col("u")).alias("down"),
                          F.count_if(F.col("v") > F.col("u")).alias("up"))
                     .persist(StorageLevel.MEMORY_AND_DISK))
        unfinished = (F.col("down") > 1) | ((F.col("down") > 0) & (F.col("up") > 0))
        nodes, open_nodes = stats.agg(F.count(F.lit(1)), F.count_if(unfinished)).first()
        if open_nodes == 0:
            stats.unpersist()
            return e.select(F.col("u").alias("node"), F.col("v").alias("component"))
        low = stats.select("u", F.least("low", "u").alias("m"), "up")
        large = (lookup_join(both.filter(F.col("v") > F.col("u")), low, ["u"], frequency="up", size=nodes)
                     .select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .persist(StorageLevel.MEMORY_AND_DISK))
        # The small star reads the large star's edges more than once; they
        # are kept rather than recomputed for each read.
        e = _small_star(large, nodes).checkpoint(eager=True)
        large.unpersist()
        stats.unpersist()
    raise ComponentsDidNotConverge(f"no star forest after {max_rounds} rounds")


def connected_components(graph: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Thread label of every post: ``(id, userid, component)``.

    Nodes are all posts plus every non-null parent id; a thread is labelled
    by the smallest node id in it, a missing parent included.
    """
    return labelled_graph(graph, max_rounds).select("id", "userid", "component")


def labelled_graph(graph: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(id, userid, dst, component)``: the graph with each post's thread label."""
    links = (graph.filter(F.col("dst").isNotNull())
                  .select(F.col("id").alias("u"), F.col("dst").alias("v")))
    labels = component_labels(links, max_rounds)
    return (graph.join(labels, graph["id"] == labels["node"], "left")
                 .select("id", "userid", "dst", F.coalesce("component", "id").alias("component")))


def component_sizes(labelled: DataFrame) -> DataFrame:
    """Posts per thread, ranked: ``(component, size, rank)``.

    Size counts distinct post ids; rank runs from 1 by size descending, ties
    by label ascending, numbered without a single-partition window.
    """
    sizes = labelled.groupBy("component").agg(F.count_distinct("id").alias("size"))
    ranked = global_rank(sizes, [F.col("size").desc(), F.col("component").asc()])
    return ranked.select("component", "size", F.col("rank").cast("int"))


def nth_component_members(labelled: DataFrame, sizes: DataFrame, n: int = 1) -> DataFrame:
    """Members of the n-th largest thread with their edge: ``(id, userid, component, src, dst)``.

    The chosen label is one row, so it is broadcast into the semi join.
    """
    chosen = sizes.filter(F.col("rank") == F.lit(n)).select("component")
    members = labelled.join(F.broadcast(chosen), "component", "left_semi")
    return members.select("id", "userid", "component", F.col("id").alias("src"), "dst")


def thread_roots(labelled: DataFrame, sizes: DataFrame, ranks=(1, 2, 3)) -> DataFrame:
    """The root of the threads ranked ``ranks``: ``(n, component, root_id, root_userid)``.

    The root is the thread's node without an outgoing edge: a post with a
    null parent (its id and author), or a parent missing from the data (its
    id, no author).  A thread that is a cycle has neither, so both are null.
    """
    chosen = (sizes.filter(F.col("rank").isin(list(ranks)))
                   .select(F.col("rank").alias("n"), "component"))
    members = labelled.join(F.broadcast(chosen.select("component")), "component", "left_semi")
    own = (members.filter(F.col("dst").isNull())
                  .select("component", F.col("id").alias("root_id"),
                          F.col("userid").alias("root_userid")))
    missing = (members.filter(F.col("dst").isNotNull())
                      .join(members.select(F.col("id").alias("dst")), "dst", "left_anti")
                      .select("component", F.col("dst").alias("root_id"),
                              F.lit(None).cast("string").alias("root_userid"))
                      .distinct())
    roots = own.unionByName(missing)
    return (chosen.join(roots, "component", "left")
                  .select(F.col("n").cast("int"), "component", "root_id", "root_userid"))


def most_replied(posts_graph: DataFrame, posts: DataFrame, k: int = 1) -> DataFrame:
    """The most-replied post present in the data.

    ``(id, userid, tweet_text, reply_count, in_degree, complete)``: in-degree
    is the observed number of distinct replies; ``complete`` says whether the
    stored reply count equals it.  Ties go to the smallest id.
    """
    degrees = in_degrees(edges(posts_graph))
    present = degrees.join(posts_graph.select("id"), "id", "left_semi")
    top = present.orderBy(F.col("in_degree").desc(), F.col("id").asc()).limit(k)
    details = (posts.select(F.col("tweetid").alias("id"), "userid", "tweet_text", "reply_count")
                    .join(F.broadcast(top), "id", "inner")
                    .dropDuplicates(["id"]))
    return details.select("id", "userid", "tweet_text", "reply_count", "in_degree",
                          (F.col("reply_count") == F.col("in_degree")).alias("complete"))


def reply_depths(graph: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Distance of every post from the root of its reply chain.

    ``(id, userid, root_id, depth)``: the root is the first node without a
    parent when following parent links (a post with a null parent, depth 0,
    or a parent missing from the data); a post in or below a cycle has no
    root, so both are null.

    Pointer doubling: each round replaces every unfinished post's ancestor
    by that ancestor's ancestor and adds the two distances, so round k
    finishes every post within 2^k hops of its root.  Depths are contiguous
    along a chain, so a round that finishes nothing more leaves only posts
    that lead into a cycle.  The per-round table is checkpointed.
    """
    spark = graph.sparkSession
    ensure_checkpoint_dir(spark)
    posts = graph.select("id", "dst")
    # The reach of a post: its current ancestor, the hops to it, and whether
    # that ancestor is a root.  A parent that is not a post is a root.
    present = posts.select(F.col("id").alias("dst"), F.lit(True).alias("_present"),
                           F.col("dst").isNull().alias("_parent_is_root"))
    reach = (posts.join(present, "dst", "left")
                  .select("id",
                          F.coalesce("dst", "id").alias("anc"),
                          F.when(F.col("dst").isNull(), F.lit(0)).otherwise(F.lit(1))
                           .cast("long").alias("hops"),
                          (F.col("dst").isNull() | F.col("_present").isNull()
                           | F.coalesce("_parent_is_root", F.lit(False))).alias("done")))
    reach = reach.checkpoint(eager=True)
    open_rows = reach.filter(~F.col("done")).count()
    for _ in range(max_rounds):
        if open_rows == 0:
            break
        step = reach.select(F.col("id").alias("anc"), F.col("anc").alias("_anc2"),
                            F.col("hops").alias("_hops2"), F.col("done").alias("_done2"))
        moved = (reach.filter(~F.col("done")).join(step, "anc", "left")
                      .select("id", F.col("_anc2").alias("anc"),
                              (F.col("hops") + F.col("_hops2")).alias("hops"),
                              F.col("_done2").alias("done")))
        reach = reach.filter(F.col("done")).unionByName(moved).checkpoint(eager=True)
        still_open = reach.filter(~F.col("done")).count()
        if still_open == open_rows:
            break
        open_rows = still_open
    result = reach.select("id", F.when(F.col("done"), F.col("anc")).alias("root_id"),
                          F.when(F.col("done"), F.col("hops")).alias("depth"))
    return graph.select("id", "userid").join(result, "id", "left")
