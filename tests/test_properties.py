"""Property tests: laws that must hold for any input, on small generated rows."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.operators import baskets as ops
from skein.operators.relational import global_rank
from skein.sources import delimited
from skein.sources.keyvalue import read_key_values, write_key_values
from skein.sources.tables import RETAIL_ORDERS_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

item = st.sampled_from(["a", "b", "c", "café", "молоко", "z z", ""])


@SETTINGS
@given(st.lists(st.lists(item, min_size=0, max_size=6, unique=True), min_size=1, max_size=8))
def test_stripes_equal_mirrored_pairs_without_repeats(spark, baskets):
    df = spark.createDataFrame(list(enumerate(baskets)), "basket_id bigint, items array<string>")
    pairs = {(r.item_a, r.item_b): r.n for r in ops.cooccurrence_pairs(df).collect()}
    stripes = {r.item: r.stripe for r in ops.cooccurrence_stripes(df).collect()}
    expected = Counter()
    for b in baskets:
        for x, y in combinations(b, 2):
            expected[tuple(sorted((x, y)))] += 1
    assert pairs == dict(expected)
    for x, stripe in stripes.items():
        for y, n in stripe.items():
            assert n == pairs[tuple(sorted((x, y)))]
    assert set(stripes) == {x for b in baskets for x in b}


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)


@SETTINGS
@given(st.dictionaries(text, st.dictionaries(text, st.integers(0, 10 ** 12), max_size=4),
                       min_size=1, max_size=6))
def test_key_value_text_round_trip(spark, scratch, data):
    # Made-up keys with tabs, quotes, line breaks and non-ASCII letters.
    rows = [(k, v) for k, v in data.items()]
    df = spark.createDataFrame(rows, "item string, stripe map<string,bigint>")
    path = os.path.join(scratch, f"kv-{uuid.uuid4().hex}")
    write_key_values(df, "item", "stripe", path)
    back = read_key_values(spark, path, "string", "map<string,bigint>").collect()
    assert {r.key: r.value for r in back} == data


order_row = st.tuples(st.integers(1, 10 ** 12), st.one_of(st.none(), st.integers(1, 10 ** 12)),
                      st.one_of(st.none(), st.integers(-5, 10 ** 6)),
                      st.one_of(st.none(), st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
                                                         fullmatch=True)),
                      st.integers(1, 10 ** 12))


@SETTINGS
@given(st.lists(order_row, min_size=1, max_size=10))
def test_tagged_lines_round_trip(spark, rows):
    df = spark.createDataFrame([("order", *r) for r in rows], RETAIL_ORDERS_SCHEMA)
    lines = delimited.to_tagged_lines(df)
    other = spark.createDataFrame([("customer", "customer,1,Ann,a@b")], "tag string, line string")
    schema = RETAIL_ORDERS_SCHEMA.fields[1:]
    from pyspark.sql import types as T
    back = delimited.parse_tagged_lines(lines.unionByName(other), "order", T.StructType(schema))
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-50, 50), st.text(max_size=3)), min_size=1, max_size=40,
                unique_by=lambda t: t), st.integers(1, 9))
def test_global_rank_matches_a_sort(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, s string").repartition(parts)
    ranked = global_rank(df, [F.col("k").desc(), F.col("s").asc()], partitions=parts)
    got = sorted((r["rank"], r.k, r.s) for r in ranked.collect())
    order = sorted(rows, key=lambda t: (-t[0], t[1].encode("utf-8")))
    assert got == [(i + 1, k, s) for i, (k, s) in enumerate(order)]


def _components_by_union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    label = {}
    for n in nodes:
        label.setdefault(find(n), []).append(n)
    return {n: min(group) for group in label.values() for n in group}


@SETTINGS
@given(st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 40)),
                       min_size=1, max_size=25))
def test_components_match_union_find(spark, replies):
    # Made-up reply links: keys are posts, values their parents (some missing, some cycles).
    from skein.operators import graph
    base = 10 ** 17
    rows = [(base + post, "u", None if parent is None else str(base + parent))
            for post, parent in replies.items()]
    posts = spark.createDataFrame(rows, "tweetid bigint, userid string, in_reply_to_tweetid string")
    got = {r.id: r.component for r in graph.connected_components(graph.post_graph(posts)).collect()}
    nodes = {base + p for p in replies} | {base + q for q in replies.values() if q is not None}
    links = [(base + p, base + q) for p, q in replies.items() if q is not None]
    expected = _components_by_union_find(links, nodes)
    assert got == {base + p: expected[base + p] for p in replies}
