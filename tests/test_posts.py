"""Post filters, mention rankings, per-user counts, sample and ingest."""

from __future__ import annotations

import os

import pytest
from oracle import check_against_sql, duckdb_rows

from skein.operators import posts as ops
from skein.plans import posts as plans

CASES = [
    (plans.posts_valid_parent, plans.POSTS_VALID_PARENT_SQL),
    (plans.posts_filter_values, plans.POSTS_FILTER_VALUES_SQL),
    (plans.posts_mentioning_terms, plans.POSTS_MENTIONING_TERMS_SQL),
    (plans.top_mentioners_task, plans.TOP_MENTIONERS_TASK_SQL),
    (plans.top_mentioners_sql, plans.TOP_MENTIONERS_SQL_SQL),
    (plans.top_mentioners_rdd, plans.TOP_MENTIONERS_RDD_SQL),
    (plans.posts_per_user, plans.POSTS_PER_USER_SQL),
    (plans.top_posters, plans.TOP_POSTERS_SQL),
    (plans.name_mention_counts, plans.NAME_MENTION_COUNTS_SQL),
    (plans.posts_csv_profile, plans.POSTS_CSV_PROFILE_SQL),
    (plans.posts_head_sample, plans.POSTS_HEAD_SAMPLE_SQL),
    (plans.posts_ingest, plans.POSTS_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def test_three_modes_on_hand_built_posts(spark):
    # Made-up accounts and texts: each mode crowns a different user.
    rows = ([("u1", "ru", "ru", "Казань", "привет")] * 3
            + [("u2", "en", "bg", "Россия", "Трамп")] * 4
            + [("u3", "ru", "ru", "Москва, Россия", "у Трампа")] * 2)
    data = [(i + 1, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        data, "tweetid bigint, userid string, account_language string, tweet_language string, "
              "user_reported_location string, tweet_text string")
    lex, locs = ["трамп"], ["РФ", "Россия"]
    winners = {m: tuple(ops.top_mentioners(df, lex, locs, "ru", 1, m).first())
               for m in ops.MODES}
    assert winners == {"sql": ("u1", 3), "rdd": ("u2", 4), "task": ("u3", 2)}


def test_decomposed_text_does_not_match(spark):
    import unicodedata
    text = "Про Квильтона"
    decomposed = unicodedata.normalize("NFD", "Про Квйльтона")
    df = spark.createDataFrame([(1, text), (2, decomposed), (3, None)], "tweetid bigint, tweet_text string")
    from skein.functions.text import mentions_any
    got = [r.tweetid for r in df.filter(mentions_any("tweet_text", ["квильтон"])).collect()]
    assert got == [1]


def test_head_sample_is_exact_across_partitions(spark, sf_medium):
    df = plans.posts(spark, sf_medium).select("tweetid", "userid", "tweet_time", "tweet_text")
    for parts in (1, 7, 23):
        got = [tuple(r) for r in ops.head_sample(df.repartition(parts), ["tweet_time", "tweetid"], 10)
               .collect()]
        expected = duckdb_rows(sf_medium, plans.POSTS_HEAD_SAMPLE_SQL)
        assert got == [tuple(r) for r in expected]


def test_ingest_splits_every_row(spark, sf_small, scratch):
    from skein.sources.tables import table_path
    out = os.path.join(scratch, "ingest")
    clean = plans.ingest_posts(spark, table_path(sf_small, "posts"), out).count()
    quarantined = plans.read_quarantine(spark, out).count()
    distinct = duckdb_rows(sf_small, "SELECT count(*) FROM (SELECT DISTINCT * FROM posts)")[0][0]
    assert clean + quarantined == distinct
    again = plans.ingest_posts(spark, table_path(sf_small, "posts"), out).count()
    assert again == clean


def test_head_sample_with_many_copies(spark):
    # Made-up rows where the earliest rows are copied many times.
    rows = [(1, "a", 1)] * 30 + [(2, "b", 1)] * 30 + [(3, "c", 2), (4, "d", 3), (5, "e", None)]
    df = spark.createDataFrame(rows, "tweetid bigint, userid string, t int").repartition(5)
    got = [tuple(r) for r in ops.head_sample(df, ["t", "tweetid"], 4).collect()]
    assert got == [(5, "e", None), (1, "a", 1), (2, "b", 1), (3, "c", 2)]


def test_terms_found_by_any_seed(spark):
    """Overlapping terms, signs with a special meaning elsewhere, and several passes."""
    texts = spark.createDataFrame([(1, "Anna.Bell wrote to ANNA"), (2, None), (3, ""), (4, "a+b [x]")],
                                  "id int, tweet_text string")
    terms = spark.createDataFrame([("anna",), ("anna.bell",), ("ann",), ("a+b",), ("[x]",), ("zoe",)],
                                  "term string")
    want = {(1, "anna"), (1, "anna.bell"), (1, "ann"), (4, "a+b"), (4, "[x]")}
    for seed in (1, 2, 5, 100):
        for most in (1_000_000, 0):
            found = ops.mentioned_terms(texts, terms, seed=seed, broadcast_terms=most).collect()
            assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert ops.mentioned_terms(texts, terms.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_runs_of_texts_are_never_broadcast(spark, sf_small, most):
    posts = plans.posts(spark, sf_small)
    names = posts.selectExpr("lower(user_screen_name) AS term").dropna().distinct()
    found = ops.mentioned_terms(posts.select("tweetid", "tweet_text"), names, broadcast_terms=most)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    for at, line in enumerate(plan):
        if "BroadcastExchange" in line:
            end = next((i for i in range(at + 1, len(plan)) if depth[i] <= depth[at]), len(plan))
            assert not any("tweet_text" in below for below in plan[at:end]), "\n".join(plan)
