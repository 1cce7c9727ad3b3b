"""Basket co-occurrence and recommendations."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import pytest
from oracle import check_against_sql, duckdb_rows
from pyspark.sql import functions as F

from skein.operators import baskets as ops
from skein.plans import baskets as plans

CASES = [
    (plans.basket_parse, plans.BASKET_PARSE_SQL),
    (plans.cooccurrence_pairs, plans.COOCCURRENCE_PAIRS_SQL),
    (plans.cooccurrence_stripes, plans.COOCCURRENCE_STRIPES_SQL),
    (plans.related_items, plans.RELATED_ITEMS_SQL),
    (plans.related_items_first_of_pair, plans.RELATED_ITEMS_FIRST_OF_PAIR_SQL),
    (plans.recommend_by_count, plans.RECOMMEND_BY_COUNT_SQL),
    (plans.recommend_by_name, plans.RECOMMEND_BY_NAME_SQL),
    (plans.basket_recommendation_job, plans.BASKET_RECOMMENDATION_JOB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.fixture()
def example(spark):
    lines = spark.createDataFrame(
        [(1, "a,b,c"), (2, "a,c"), (3, "b,c"), (4, "z"), (5, " a,b,a ,\r\n"), (6, "")],
        "basket_id bigint, line string")
    return ops.parse_baskets(lines)


def test_parse_keeps_fields(example):
    rows = {r.basket_id: r.items for r in example.collect()}
    assert rows[5] == ["a", "b", "a ", ""]
    assert rows[6] == [""]


def test_pairs_and_stripes_example(example):
    four = example.filter("basket_id <= 4")
    pairs = {(r.item_a, r.item_b): r.n for r in ops.cooccurrence_pairs(four).collect()}
    assert pairs == {("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 2}
    stripes = {r.item: r.stripe for r in ops.cooccurrence_stripes(four).collect()}
    assert stripes == {"a": {"b": 1, "c": 2}, "b": {"a": 1, "c": 2},
                       "c": {"a": 2, "b": 2}, "z": {}}
    related = [(r.partner, r.n) for r in ops.related_items(ops.cooccurrence_pairs(four))
               .filter("item = 'b'").orderBy("rank").collect()]
    assert related == [("c", 2), ("a", 1)]
    first = [(r.partner, r.n) for r in ops.related_items(ops.cooccurrence_pairs(four), False)
             .filter("item = 'b'").collect()]
    assert first == [("c", 2)]
    counts = ops.stripe_counts(four)
    by_count = ops.recommend(counts, 1, "count").filter("item = 'a'").first()
    by_name = ops.recommend(counts, 1, "name").filter("item = 'a'").first()
    assert (by_count.partner, by_name.partner) == ("c", "b")


def test_repeats_follow_each_definition(spark):
    lines = spark.createDataFrame([(1, "a,b,a")], "basket_id bigint, line string")
    parsed = ops.parse_baskets(lines)
    pairs = {(r.item_a, r.item_b): r.n for r in ops.cooccurrence_pairs(parsed).collect()}
    assert pairs == {("a", "a"): 1, ("a", "b"): 2}
    stripes = {r.item: r.stripe for r in ops.cooccurrence_stripes(parsed).collect()}
    assert stripes == {"a": {"b": 2}, "b": {"a": 1}}


def test_key_value_round_trip_keeps_non_ascii(spark, scratch):
    # Made-up item names with accents and Cyrillic.
    lines = spark.createDataFrame([(1, "café,молоко,tea"), (2, "молоко,café")],
                                  "basket_id bigint, line string")
    out = os.path.join(scratch, "kv-roundtrip")
    got = {(r.item, r.partner, r.n) for r in plans.run_basket_job(lines, out).collect()}
    assert ("café", "молоко", 2) in got and ("молоко", "tea", 1) in got
    text = "".join(open(os.path.join(out, "stripes", f), encoding="utf-8").read()
                   for f in os.listdir(os.path.join(out, "stripes")) if f.startswith("part-"))
    assert "молоко" in text


def test_generate_baskets_laws(spark, sf_small):
    first = {r.basket_id: r.items for r in plans.generate_baskets(spark, sf_small).collect()}
    again = {r.basket_id: r.items for r in plans.generate_baskets(spark, sf_small).collect()}
    vocab = set(plans.vocabulary(spark.read.parquet(os.path.join(sf_small, "basket_lines.parquet"))))
    assert first == again
    assert sorted(first) == list(range(1, 201))
    for items in first.values():
        assert 1 <= len(items) <= 10 and len(set(items)) == len(items)
        assert set(items) <= vocab
    sizes = Counter(len(v) for v in first.values())
    assert len(sizes) > 3


def _exact_pairs(data_dir):
    rows = duckdb_rows(data_dir, plans.COOCCURRENCE_PAIRS_SQL)
    return {(a, b): n for a, b, n in rows if a != b}


@pytest.mark.parametrize("which", ["sf_small", "sf_medium"])
def test_frequent_pairs_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    n_baskets = duckdb_rows(data_dir, "SELECT count(*) FROM basket_lines")[0][0]
    support, error = plans.approx_pair_bounds(n_baskets)
    exact = _exact_pairs(data_dir)
    got = {(r.item_a, r.item_b): r.n for r in plans.approx_top_pairs(spark, data_dir).collect()}
    for pair, n in got.items():
        assert pair[0] < pair[1]
        assert abs(n - exact[pair]) <= error
        assert exact[pair] >= support - error
    for pair, n in exact.items():
        if n >= support + error:
            assert pair in got


def test_frequent_pairs_against_brute_force(spark):
    # Small made-up baskets with repeats: count every position pair by hand.
    baskets = [["a", "b", "a"], ["a", "b"], ["b", "c"], ["a", "b", "c", "a"], ["d"]]
    df = spark.createDataFrame(list(enumerate(baskets)), "basket_id bigint, items array<string>")
    exact = Counter()
    for items in baskets:
        for x, y in combinations(items, 2):
            if x != y:
                exact[tuple(sorted((x, y)))] += 1
    got = {(r.item_a, r.item_b): r.n for r in ops.frequent_pairs(df, 3).collect()}
    assert got == {p: n for p, n in exact.items() if n >= 3}


def test_association_rules_against_enumeration(spark):
    """Rules of small baskets, repeats included, equal those of all item sets counted one by one."""
    rows = [["a", "b", "c", "a"], ["a", "b"], ["b", "c"], ["a", "b", "c", "d"], ["d"], [""], ["", "a"]] * 3
    held = {}
    for basket in rows:
        for size in range(1, 5):
            for items in combinations(sorted(set(basket)), size):
                held[items] = held.get(items, 0) + 1
    want = {}
    for items, n in held.items():
        for item in items if n >= 6 and len(items) > 1 else ():
            rest = tuple(i for i in items if i != item)
            if n / held[rest] >= 0.5:
                want[rest, item] = (n, n / held[rest], n / held[rest] / (held[(item,)] / len(rows)))
    got = ops.association_rules(spark.createDataFrame([(r,) for r in rows], "items array<string>"),
                                min_baskets=6, min_confidence=0.5).collect()
    assert len(got) == len(want) > 4
    for r in got:
        assert (r.baskets, r.confidence, r.lift) == pytest.approx(want[tuple(r.antecedent), r.consequent])


def test_item_sets_of_every_size(spark):
    rows = [(list("abcde"),)] * 4 + [(list("edcb") + ["b", "x"],)] * 3 + [([],), (None,)]
    baskets = spark.createDataFrame(rows, "items array<string>")
    found = {tuple(r["set"]): r["baskets"] for r in ops.frequent_sets(baskets, 4).collect()}
    assert found == {s: 4 if "a" in s else 7 for n in range(1, 6) for s in combinations("abcde", n)}


def test_pairs_of_a_very_long_basket(spark):
    """Three thousand items give 4.5 million pairs without a row that holds them all."""
    basket = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(3000)),
                                               lambda i: i.cast("string")).alias("items"))
    assert ops.cooccurrence_pairs(basket).count() == 3000 * 2999 // 2
