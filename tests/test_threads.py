"""Reply graph, thread labels, sizes, members and starters."""

from __future__ import annotations

import os

import pytest
from oracle import check_against_sql, duckdb_rows

from skein.operators import graph as ops
from skein.plans import threads as plans

CASES = [
    (plans.reply_graph_vertices, plans.REPLY_GRAPH_VERTICES_SQL),
    (plans.reply_graph_edges, plans.REPLY_GRAPH_EDGES_SQL),
    (plans.reply_in_degrees, plans.REPLY_IN_DEGREES_SQL),
    (plans.most_replied_post, plans.MOST_REPLIED_POST_SQL),
    (plans.reply_components, plans.REPLY_COMPONENTS_SQL),
    (plans.thread_sizes, plans.THREAD_SIZES_SQL),
    (plans.nth_thread_members, plans.NTH_THREAD_MEMBERS_SQL),
    (plans.thread_starter, plans.THREAD_STARTER_SQL),
    (plans.largest_thread_job, plans.LARGEST_THREAD_JOB_SQL),
    (plans.thread_depths, plans.THREAD_DEPTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


BASE = 10 ** 17


def _posts(spark, rows):
    data = [(BASE + i, u, None if p is None else (p if isinstance(p, str) else str(BASE + p)))
            for i, u, p in rows]
    return spark.createDataFrame(data, "tweetid bigint, userid string, in_reply_to_tweetid string")


def test_worked_example(spark):
    posts = _posts(spark, [(2, "u1", 1), (3, "u2", 1), (4, "u3", 3), (5, "u4", None),
                           (6, "u5", 5), (7, "u6", None), (8, "u7", "bad")])
    graph = ops.post_graph(posts)
    assert sorted(r.id - BASE for r in ops.vertices(graph).collect()) == [2, 3, 4, 5, 6, 7]
    deg = {r.id - BASE: r.in_degree for r in ops.in_degrees(ops.edges(graph)).collect()}
    assert deg == {1: 2, 3: 1, 5: 1}
    labels = {r.id - BASE: r.component - BASE
              for r in ops.connected_components(graph).collect()}
    assert labels == {2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}
    labelled = ops.labelled_graph(graph)
    sizes = ops.component_sizes(labelled)
    roots = {r.n: (r.root_id - BASE, r.root_userid)
             for r in ops.thread_roots(labelled, sizes, (1, 2, 3, 4)).collect()}
    assert roots == {1: (1, None), 2: (5, "u4"), 3: (7, "u6")}


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_deep_chain_cycles_and_missing_parents(spark):
    rows = []
    # A chain 3000 replies deep whose root is missing from the data.
    rows += [(i, "chain", i - 1) for i in range(1, 3001)]
    # A two-post cycle and a three-post cycle with a reply hanging off it.
    rows += [(5001, "c", 5002), (5002, "c", 5001)]
    rows += [(6001, "d", 6003), (6002, "d", 6001), (6003, "d", 6002), (6004, "d", 6002)]
    # A star of replies to one popular post, and a post replying to itself.
    rows += [(7000, "star", None)] + [(7000 + i, "s", 7000) for i in range(1, 200)]
    rows += [(9000, "self", 9000)]
    posts = _posts(spark, rows)
    graph = ops.post_graph(posts)
    got = {r.id: r.component for r in ops.connected_components(graph).collect()}
    nodes = {BASE + i for i, _, _ in rows} | {BASE + p for _, _, p in rows if p is not None}
    pairs = [(BASE + i, BASE + p) for i, _, p in rows if p is not None]
    expected = _union_find(pairs, nodes)
    assert got == {n: expected[n] for n in got}
    labelled = ops.labelled_graph(graph)
    sizes = ops.component_sizes(labelled)
    roots = {r.n: (r.root_id, r.root_userid)
             for r in ops.thread_roots(labelled, sizes, (1, 2, 3, 4)).collect()}
    assert roots[1] == (BASE, None)
    assert roots[2] == (BASE + 7000, "star")
    assert roots[3] == (None, None)


def test_thread_job_reports_sizes(spark, sf_small, scratch):
    from skein.sources.tables import table_path
    out = os.path.join(scratch, "thread-job")
    plans.run_thread_job(spark, table_path(sf_small, "posts"), out).count()
    expected = [r[1] for r in duckdb_rows(sf_small, plans.THREAD_SIZES_SQL + " ORDER BY rank LIMIT 3")]
    assert plans.largest_thread_sizes(spark, out) == expected


def _walk_depths(rows):
    parent = {BASE + i: (None if p is None or isinstance(p, str) else BASE + p) for i, _, p in rows
              if p is None or not isinstance(p, str)}
    out = {}
    for x in parent:
        seen, cur, hops = set(), x, 0
        while cur in parent and parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, hops = parent[cur], hops + 1
        if cur in seen:
            out[x] = (None, None)
        else:
            out[x] = (cur, hops)
    return out


def test_depths_against_a_walk(spark):
    rows = [(i, "chain", i - 1) for i in range(1, 1500)]
    rows += [(5001, "c", 5002), (5002, "c", 5001), (5003, "c", 5002)]
    rows += [(7000, "star", None)] + [(7000 + i, "s", 7000) for i in range(1, 50)]
    rows += [(8000, "x", 7999), (8001, "y", 8000)]
    graph = ops.post_graph(_posts(spark, rows))
    got = {r.id: (r.root_id, r.depth) for r in ops.reply_depths(graph).collect()}
    assert got == _walk_depths(rows)
