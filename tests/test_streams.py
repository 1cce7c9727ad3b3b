"""Streaming ingest and counters: equal to the batch answers, across restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from oracle import assert_same_rows, check_against_sql, duckdb_rows, spark_rows

from skein.plans import posts as post_plans
from skein.plans import streams as plans
from skein.plans import threads as thread_plans
from skein.streaming import posts as streams

CASES = [
    (plans.posts_stream_ingest, plans.POSTS_STREAM_INGEST_SQL),
    (plans.stream_mention_counts, plans.STREAM_MENTION_COUNTS_SQL),
    (plans.stream_reply_counts, plans.STREAM_REPLY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)
    # A rerun resumes from the checkpoint and changes nothing.
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def _split_source(src_dir: str, dest: str, parts: int) -> list[str]:
    """Write the posts table as ``parts`` files, the late rows at the end of the last one."""
    table = pq.read_table(os.path.join(src_dir, "posts.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"posts-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_restart_after_a_failed_batch(spark, sf_small, scratch, monkeypatch):
    staging = os.path.join(scratch, "stream-staging")
    source = os.path.join(scratch, "stream-source")
    os.makedirs(source, exist_ok=True)
    files = _split_source(sf_small, staging, 4)
    out = os.path.join(scratch, "stream-ingest")
    # The first two files arrive and are ingested.
    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    streams.run_ingest(spark, source, out, "posts-*.parquet", max_files_per_trigger=1)
    # The next file arrives; its batch dies after writing, before it commits.
    os.rename(files[2], os.path.join(source, os.path.basename(files[2])))
    real = streams._replace_batch

    def write_then_fail(df, path, batch_id, partition_cols=()):
        real(df, path, batch_id, partition_cols)
        raise RuntimeError("executor lost")  # made up for the test

    monkeypatch.setattr(streams, "_replace_batch", write_then_fail)
    with pytest.raises(Exception):
        streams.run_ingest(spark, source, out, "posts-*.parquet", max_files_per_trigger=1)
    monkeypatch.setattr(streams, "_replace_batch", real)
    # The job restarts, replays that batch, and the last file arrives later.
    streams.run_ingest(spark, source, out, "posts-*.parquet", max_files_per_trigger=1)
    os.rename(files[3], os.path.join(source, os.path.basename(files[3])))
    streams.run_ingest(spark, source, out, "posts-*.parquet", max_files_per_trigger=1)
    clean = spark_rows(streams.read_ingested(spark, out, "clean"))
    assert_same_rows(clean, duckdb_rows(sf_small, plans.POSTS_STREAM_INGEST_SQL))
    quarantined = streams.read_ingested(spark, out, "quarantine")
    bad = duckdb_rows(sf_small, f"""SELECT count(*) FROM (SELECT DISTINCT * FROM posts
        WHERE NOT {post_plans._VALID})""")[0][0]
    assert quarantined.count() == bad


def test_counters_across_arrivals(spark, sf_small, scratch):
    staging = os.path.join(scratch, "count-staging")
    source = os.path.join(scratch, "count-source")
    os.makedirs(source, exist_ok=True)
    files = _split_source(sf_small, staging, 3)
    replies = os.path.join(scratch, "reply-counts")
    mentions = os.path.join(scratch, "mention-counts")
    for f in files:
        os.rename(f, os.path.join(source, os.path.basename(f)))
        streams.run_reply_counts(spark, source, replies, "posts-*.parquet")
        streams.run_mention_counts(spark, source, mentions, post_plans.LEXICON,
                                   post_plans.LOCATIONS, "ru", "posts-*.parquet")
    got = spark_rows(streams.read_latest_counts(spark, replies, "id", "long", "in_degree"))
    assert_same_rows(got, duckdb_rows(sf_small, thread_plans.REPLY_IN_DEGREES_SQL))
    counts = streams.read_latest_counts(spark, mentions, "userid", "string", "mention_count")
    assert_same_rows(spark_rows(counts), duckdb_rows(sf_small, plans.STREAM_MENTION_COUNTS_SQL))
    top = counts.orderBy(counts.mention_count.desc(), "userid").first()
    expected = duckdb_rows(sf_small, post_plans.TOP_MENTIONERS_TASK_SQL)
    assert [tuple(top)] == [tuple(r) for r in expected]
